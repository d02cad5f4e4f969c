WITH @latest_calendar@,
@windows@,
tagged AS (
    SELECT w.window_order, w."window", w.bucket, c.*
    FROM windows w JOIN calendar c
      ON c.release_bucket = w.bucket AND c.days_from_snapshot BETWEEN w.lo AND w.hi
),
standouts AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, window_order ORDER BY
        CASE WHEN bucket = 'upcoming' THEN added END DESC NULLS LAST,
        rating DESC NULLS LAST,
        CASE WHEN bucket = 'recent' THEN released END DESC NULLS LAST,
        CASE WHEN bucket = 'upcoming' THEN released END ASC NULLS LAST,
        game_name ASC NULLS LAST, game_id ASC NULLS LAST) = 1
),
stats AS (
    SELECT snapshot_date, window_order,
        CAST(count(*) AS BIGINT) AS titles,
        CAST(count(*) FILTER (WHERE rating > 0) AS BIGINT) AS rated_titles,
        CAST(printf('%.2f', CAST(sum(CAST(rating AS DECIMAL(20, 6))) FILTER (WHERE rating > 0) AS DOUBLE)
            / count(*) FILTER (WHERE rating > 0)) AS DOUBLE) AS avg_rating
    FROM tagged GROUP BY snapshot_date, window_order
),
grid AS (SELECT d.snapshot_date, w.* FROM (SELECT DISTINCT snapshot_date FROM calendar) d CROSS JOIN windows w)
SELECT  CAST(g.window_order AS INTEGER) AS window_order, g."window",
    coalesce(st.titles, 0) AS titles, coalesce(st.rated_titles, 0) AS rated_titles, st.avg_rating,
    CASE WHEN st.titles IS NULL THEN 'n/a' ELSE s.game_name END AS standout,
    CASE WHEN st.titles IS NULL THEN 'n/a'
         WHEN g.bucket = 'recent' THEN 'rating ' || CASE WHEN s.rating IS NULL THEN 'n/a' WHEN s.rating = floor(s.rating) THEN format('{:,}', CAST(s.rating AS BIGINT)) ELSE rtrim(rtrim(printf('%.2f', s.rating), '0'), '.') END
         ELSE 'added ' || CASE WHEN s.added IS NULL THEN 'n/a' ELSE format('{:,}', s.added) END END AS standout_metric
FROM grid g
LEFT JOIN stats st ON st.snapshot_date = g.snapshot_date AND st.window_order = g.window_order
LEFT JOIN standouts s ON s.snapshot_date = g.snapshot_date AND s.window_order = g.window_order
