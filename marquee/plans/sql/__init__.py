"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``NAME.sql`` file beside this module computes the result of the job
``NAME`` over the tables ``game_snapshots``, ``catalog_pages`` and
``load_runs`` registered as views.  Shared definitions are written once below
and substituted for ``@name@`` markers.
"""

from __future__ import annotations

from importlib import resources

#: Link prefix of title pages, as the jobs use by default.
URL_PREFIX = "https://catalog.example/games/"

#: Rows of the newest snapshot date.
LATEST = """latest AS (
    SELECT * FROM game_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
)"""

#: Calendar columns over a relation ``src`` of raw snapshot rows.
CALENDAR_OF_SRC = """named AS (
    SELECT *,
        list_sort(list_distinct([n FOR n IN [json_extract_string(e, '$.platform.name')
            FOR e IN json_extract(platforms_json, '$[*]')] IF n IS NOT NULL AND n <> ''])) AS pl,
        list_sort(list_distinct([n FOR n IN [json_extract_string(e, '$.name')
            FOR e IN json_extract(genres_json, '$[*]')] IF n IS NOT NULL AND n <> ''])) AS gl
    FROM src
),
calendar AS (
    SELECT
        snapshot_date, window_start_date, window_end_date, game_id, slug,
        name AS game_name,
        CASE WHEN slug IS NOT NULL THEN '@url_prefix@' || slug END AS source_url,
        released,
        CAST(date_trunc('month', released) AS DATE) AS release_month,
        CASE WHEN released IS NULL THEN 'tba' WHEN released > snapshot_date THEN 'upcoming' ELSE 'recent' END
            AS release_bucket,
        CAST(datediff('day', snapshot_date, released) AS BIGINT) AS days_from_snapshot,
        coalesce(pl[1], 'Unknown') AS primary_platform,
        CASE WHEN len(pl) > 0 THEN array_to_string(pl, ', ') END AS platform_names,
        CASE WHEN len(gl) > 0 THEN array_to_string(gl, ', ') END AS genre_names,
        rating, ratings_count, metacritic, added,
        nullif(json_extract_string(esrb_rating_json, '$.name'), '') AS esrb_rating_name,
        background_image_url
    FROM named
)"""

LATEST_CALENDAR = LATEST + ",\nsrc AS (SELECT * FROM latest),\n" + CALENDAR_OF_SRC
ALL_CALENDAR = "src AS (SELECT * FROM game_snapshots),\n" + CALENDAR_OF_SRC

#: The five digest windows.
WINDOWS = """windows AS (
    SELECT * FROM (VALUES
        (1, 'Last 30 days', 'recent', -30, 0),
        (2, 'Last 90 days', 'recent', -90, 0),
        (3, 'Next 30 days', 'upcoming', 1, 30),
        (4, 'Next 90 days', 'upcoming', 1, 90),
        (5, 'Days 91-365 ahead', 'upcoming', 91, 365)
    ) AS w(window_order, "window", bucket, lo, hi)
)"""



#: Page envelope facts and the fetch stop rules over ``catalog_pages``.
PAGES = """parsed AS (
    SELECT page_id, snapshot_date, shard_id, segment, page_number, fetched_at,
        NOT CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_corrupt,
        body
    FROM catalog_pages
),
facts AS (
    SELECT *,
        CASE WHEN NOT is_corrupt THEN
            CAST(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY'
                THEN json_array_length(body, '$.results') END, 0) AS INTEGER) END AS result_count,
        CASE WHEN NOT is_corrupt THEN coalesce(json_extract_string(body, '$.next') <> '', false) END AS has_next
    FROM parsed
),
latest_copy AS (
    SELECT * FROM facts WHERE page_number BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, shard_id, segment, page_number
        ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
),
walked AS (
    SELECT *,
        row_number() OVER w AS seq,
        coalesce(max(CASE WHEN is_corrupt OR result_count = 0 OR NOT has_next THEN 1 ELSE 0 END)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped
    FROM latest_copy
    WINDOW w AS (PARTITION BY snapshot_date, shard_id, segment ORDER BY page_number)
),
reached AS (
    SELECT snapshot_date, shard_id, segment, page_number, page_id, is_corrupt,
        CASE WHEN NOT is_corrupt THEN result_count END AS result_count
    FROM walked
    WHERE page_number = seq AND stopped = 0 AND (is_corrupt OR result_count > 0)
),
fetch_stats AS (
    SELECT d.snapshot_date,
        CAST(count(r.page_id) AS BIGINT) AS pages_fetched,
        CAST(count(DISTINCT r.segment) AS INTEGER) AS segments_fetched,
        CAST(coalesce(sum(r.result_count), 0) AS BIGINT) AS records
    FROM (SELECT DISTINCT snapshot_date FROM catalog_pages) d
    LEFT JOIN (SELECT * FROM reached WHERE NOT is_corrupt AND result_count > 0) r USING (snapshot_date)
    GROUP BY d.snapshot_date
)"""

_MARKERS = {
    "@latest@": LATEST,
    "@latest_calendar@": LATEST_CALENDAR,
    "@all_calendar@": ALL_CALENDAR,
    "@windows@": WINDOWS,
    "@pages@": PAGES,
}


def render(text: str, url_prefix: str = URL_PREFIX) -> str:
    for marker, body in _MARKERS.items():
        text = text.replace(marker, body)
    return text.replace("@url_prefix@", url_prefix)


def oracle_queries(url_prefix: str = URL_PREFIX) -> dict[str, str]:
    """Every reference query, by job name."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = render(entry.read_text(), url_prefix)
    return out
