"""Release windows, ranked top titles, standouts and the export order.

Top-k is a ``row_number`` over ``snapshot_date`` followed by ``rank <= k``;
Spark rewrites that into a partial ``WindowGroupLimit`` that keeps only k rows
per date in every map task, so even a date holding a third of all rows ships
at most k rows per task through the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import aggregates as A
from marquee.operators import models as M
from marquee.operators.snapshot import with_previous


@dataclass(frozen=True)
class ReleaseWindow:
    """An inclusive day-offset range of one release bucket."""

    order: int
    label: str
    bucket: str
    lo: int
    hi: int


#: The five digest windows, in report order.  They overlap on purpose.
DIGEST_WINDOWS = (
    ReleaseWindow(1, "Last 30 days", "recent", -30, 0),
    ReleaseWindow(2, "Last 90 days", "recent", -90, 0),
    ReleaseWindow(3, "Next 30 days", "upcoming", 1, 30),
    ReleaseWindow(4, "Next 90 days", "upcoming", 1, 90),
    ReleaseWindow(5, "Days 91-365 ahead", "upcoming", 91, 365),
)

RECENT_GROUP = "recent_last_90_highest_rated"
UPCOMING_GROUP = "upcoming_next_90_most_added"

TOP_TITLE_COLUMNS = [
    "title_group",
    "rank_in_group",
    "snapshot_date",
    "game_id",
    "game_name",
    "released",
    "days_from_snapshot",
    "primary_platform",
    "genre_names",
    "rating",
    "metacritic",
    "added",
    "source_url",
]

EXPORT_COLUMNS = [
    "snapshot_date",
    "window_start_date",
    "window_end_date",
    "game_id",
    "game_name",
    "release_bucket",
    "released",
    "days_from_snapshot",
    "primary_platform",
    "platform_names",
    "genre_names",
    "rating",
    "ratings_count",
    "metacritic",
    "added",
    "source_url",
]


def in_release_window(bucket: str, lo: int, hi: int) -> Column:
    """Rows of ``bucket`` with ``lo <= days_from_snapshot <= hi``; null offsets never match."""
    return (F.col("release_bucket") == F.lit(bucket)) & F.col("days_from_snapshot").between(lo, hi)


def slice_release_window(calendar: DataFrame, bucket: str, lo: int, hi: int) -> DataFrame:
    """Calendar rows of one bucket within an inclusive day-offset range."""
    return calendar.where(in_release_window(bucket, lo, hi))


# -- orderings ---------------------------------------------------------------------


def recent_rank_order() -> list[Column]:
    """Highest rated first: rating, metacritic, newest release, then name and id."""
    return [
        F.col("rating").desc_nulls_last(),
        F.col("metacritic").desc_nulls_last(),
        F.col("released").desc_nulls_last(),
        F.col("game_name").asc_nulls_last(),
        F.col("game_id").asc_nulls_last(),
    ]


def upcoming_rank_order() -> list[Column]:
    """Most added first: added, rating, soonest release, then name and id."""
    return [
        F.col("added").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("released").asc_nulls_last(),
        F.col("game_name").asc_nulls_last(),
        F.col("game_id").asc_nulls_last(),
    ]


def recent_standout_key() -> Column:
    """Standout order of a recent window: rating, newest release, name, id (no metacritic)."""
    return A.sort_key(
        A.desc_key("rating"),
        A.date_desc_key("released"),
        A.asc_key("game_name"),
        A.asc_key("game_id"),
    )


def recent_rank_key() -> Column:
    """:func:`recent_rank_order` as a struct key for ``min_by``."""
    return A.sort_key(
        A.desc_key("rating"),
        A.desc_key("metacritic"),
        A.date_desc_key("released"),
        A.asc_key("game_name"),
        A.asc_key("game_id"),
    )


def upcoming_rank_key() -> Column:
    """:func:`upcoming_rank_order` as a struct key for ``min_by``."""
    return A.sort_key(
        A.desc_key("added"),
        A.desc_key("rating"),
        A.asc_key("released"),
        A.asc_key("game_name"),
        A.asc_key("game_id"),
    )


# -- top titles --------------------------------------------------------------------


def _top_group(calendar: DataFrame, group: str, bucket: str, lo: int, hi: int, order, k: int) -> DataFrame:
    """Rank one bucket's window per date and keep ``k`` rows.

    ``calendar`` is a release calendar, or a ranking calendar carrying the
    platform and genre JSON, whose name lists are then built for the kept
    rows only.
    """
    w = Window.partitionBy("snapshot_date").orderBy(*order)
    ranked = slice_release_window(calendar, bucket, lo, hi).withColumn(
        "rank_in_group", F.row_number().over(w)
    )
    kept = ranked.where(F.col("rank_in_group") <= k)
    if "platforms_json" in kept.columns and "primary_platform" not in kept.columns:
        kept = M.with_name_lists(kept)
    return kept.select(
        F.lit(group).alias("title_group"),
        F.col("rank_in_group").cast("bigint").alias("rank_in_group"),
        *TOP_TITLE_COLUMNS[2:],
    )


def top_recent(calendar: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot date, the k highest-rated titles released 90 to 0 days before it."""
    return _top_group(calendar, RECENT_GROUP, "recent", -90, 0, recent_rank_order(), k)


def top_upcoming(calendar: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot date, the k most-added titles due 1 to 90 days after it."""
    return _top_group(calendar, UPCOMING_GROUP, "upcoming", 1, 90, upcoming_rank_order(), k)


def top_titles(calendar: DataFrame, k: int = 10) -> DataFrame:
    """Top titles mart: both ranked groups, recent first, nothing removed."""
    return top_recent(calendar, k).unionByName(top_upcoming(calendar, k))


def top_titles_head(top: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` ranks of each group with the ten report columns."""
    return top.where(F.col("rank_in_group") <= n).select(
        "title_group",
        "rank_in_group",
        "game_name",
        "released",
        "days_from_snapshot",
        "primary_platform",
        "genre_names",
        "rating",
        "metacritic",
        "added",
    )


# -- standouts ---------------------------------------------------------------------


def window_memberships(windows=DIGEST_WINDOWS) -> Column:
    """Array of the windows (order, label, bucket) a calendar row falls in.

    A row belongs to at most a few overlapping windows, so exploding this
    array replaces a range join against the window table.
    """
    members = [
        F.when(
            in_release_window(w.bucket, w.lo, w.hi),
            F.struct(
                F.lit(w.order).alias("window_order"),
                F.lit(w.label).alias("window"),
                F.lit(w.bucket).alias("bucket"),
            ),
        )
        for w in windows
    ]
    return F.filter(F.array(*members), lambda m: m.isNotNull())


def standout_title(calendar: DataFrame, windows=DIGEST_WINDOWS) -> DataFrame:
    """The single standout title of each release window; all windows always present.

    Rows are tagged with their windows, then one aggregate per (date, window)
    keeps the first title by the window's order with ``min_by``; partial
    aggregation happens before the shuffle.  Empty windows come from the
    window list and carry nulls.
    """
    picked = window_standouts(calendar, windows)
    window_list = calendar.sparkSession.createDataFrame(
        [(w.order, w.label) for w in windows], "window_order int, window string"
    )
    return (
        window_list.join(picked.drop("window"), "window_order", "left")
        .orderBy("window_order")
        .select("window", "game_id", "game_name", "rating", "added")
    )


def window_standouts(calendar: DataFrame, windows=DIGEST_WINDOWS) -> DataFrame:
    """Per (snapshot_date, window): the standout's id, name, rating and added."""
    tagged = calendar.select(
        "snapshot_date",
        "game_id",
        "game_name",
        "rating",
        "added",
        "release_bucket",
        F.explode(window_memberships(windows)).alias("w"),
        recent_standout_key().alias("_recent_key"),
        upcoming_rank_key().alias("_upcoming_key"),
    )
    recent = tagged.where(F.col("w.bucket") == "recent").groupBy(
        "snapshot_date", F.col("w.window_order").alias("window_order"), F.col("w.window").alias("window")
    ).agg(F.min_by(F.struct("game_id", "game_name", "rating", "added"), "_recent_key").alias("s"))
    upcoming = tagged.where(F.col("w.bucket") == "upcoming").groupBy(
        "snapshot_date", F.col("w.window_order").alias("window_order"), F.col("w.window").alias("window")
    ).agg(F.min_by(F.struct("game_id", "game_name", "rating", "added"), "_upcoming_key").alias("s"))
    return recent.unionByName(upcoming).select(
        "snapshot_date", "window_order", "window", "s.game_id", "s.game_name", "s.rating", "s.added"
    )


# -- export order --------------------------------------------------------------------


def export_order() -> list[Column]:
    """Export order: upcoming, recent, others; release date; rating desc; name; id."""
    bucket_rank = (
        F.when(F.col("release_bucket") == "upcoming", 0)
        .when(F.col("release_bucket") == "recent", 1)
        .otherwise(2)
    )
    return [
        bucket_rank.asc(),
        F.col("released").asc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("game_name").asc_nulls_last(),
        F.col("game_id").asc_nulls_last(),
    ]


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in a global order without moving all rows into one task.

    Rows are range-partitioned and sorted by ``order``, and each row gets its
    rank inside its partition.  The sorted rows are checkpointed to the shared
    folder so that the per-partition counts and the rows come from the same
    physical layout; the running totals of those counts (one row per
    partition, a bounded and broadcast-safe table) give each partition's offset.
    """
    parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part_of = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part_of.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), part_of == F.col("_part"), "inner")
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop(
        "_mid", "_part", "_offset"
    )


def calendar_export(calendar: DataFrame) -> DataFrame:
    """The sixteen export columns with ``export_position`` numbering the export order."""
    projected = calendar.select(*EXPORT_COLUMNS)
    return number_rows(projected, export_order(), "export_position")


# -- request selection ------------------------------------------------------------------

#: Defaults of the list API requests: rows per page and pages per segment.
PAGE_SIZE = 40
MAX_PAGES = 3


def segment_records(
    games: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES, window_days: int = 365
) -> DataFrame:
    """The selection the list API is asked for, applied to a snapshot's titles.

    Per snapshot date A: titles released in ``[A-365, A]`` form ``recent``
    (newest first) and those in ``[A+1, A+365]`` form ``upcoming`` (soonest
    first), ties by id; undated titles are left out.  Each segment keeps its
    first ``page_size * max_pages`` titles, numbered by position and page.
    The cap is a top-k per segment, limited map-side before the shuffle.
    """
    cap = page_size * max_pages
    released, as_of = F.col("released"), F.col("snapshot_date")
    segment = (
        F.when(released.between(F.date_sub(as_of, window_days), as_of), F.lit("recent"))
        .when(released.between(F.date_add(as_of, 1), F.date_add(as_of, window_days)), F.lit("upcoming"))
    )
    tagged = games.select("snapshot_date", "game_id", "released", segment.alias("segment")).where(
        F.col("segment").isNotNull()
    )
    # Newest-first for recent and soonest-first for upcoming, as one ascending key.
    distance = F.abs(F.datediff(released, as_of))
    w = Window.partitionBy("snapshot_date", "segment").orderBy(distance.asc(), F.col("game_id").asc())
    ranked = tagged.withColumn("position", F.row_number().over(w)).where(F.col("position") <= cap)
    return ranked.select(
        "segment",
        F.col("position").cast("int").alias("position"),
        F.ceil(F.col("position") / F.lit(page_size)).cast("int").alias("page_number"),
        "game_id",
        "released",
    )


# -- momentum across snapshots -------------------------------------------------------------

MOMENTUM_COLUMNS = [
    "snapshot_date",
    "rank_in_group",
    "game_id",
    "game_name",
    "released",
    "days_from_snapshot",
    "previous_snapshot_date",
    "previous_added",
    "added",
    "added_gain",
]


def added_momentum(raw: DataFrame, k: int = 10, horizon_days: int = 90) -> DataFrame:
    """Per snapshot date, the ``k`` titles due within ``horizon_days`` that gained the most adds.

    The gain is ``added`` minus the title's ``added`` at its previous snapshot
    date; titles without a previous snapshot or without both counts are left
    out.  Order: gain, then ``added``, descending; then name and id.  Rows
    shuffle once by title, and the per-date cut runs as a partial top-k before
    its shuffle, so a date holding most titles still moves only ``k`` rows
    per task.
    """
    paired = with_previous(raw, ["name", "released", "added"]).select(
        "game_id",
        "snapshot_date",
        F.col("name").alias("game_name"),
        "released",
        "added",
        F.col("previous.snapshot_date").alias("previous_snapshot_date"),
        F.col("previous.added").alias("previous_added"),
    )
    days = F.datediff("released", "snapshot_date").cast("bigint")
    candidates = paired.where(
        F.col("previous_added").isNotNull()
        & F.col("added").isNotNull()
        & days.between(1, horizon_days)
    ).select(
        "*",
        days.alias("days_from_snapshot"),
        (F.col("added") - F.col("previous_added")).cast("bigint").alias("added_gain"),
    )
    by_date = Window.partitionBy("snapshot_date").orderBy(
        F.col("added_gain").desc(),
        F.col("added").desc(),
        F.col("game_name").asc_nulls_last(),
        F.col("game_id").asc(),
    )
    ranked = candidates.withColumn("rank_in_group", F.row_number().over(by_date).cast("bigint"))
    return ranked.where(F.col("rank_in_group") <= k).select(*MOMENTUM_COLUMNS)
