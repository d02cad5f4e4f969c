"""Digest tables: window summary, headline counts, highlights, mixes and coverage.

Each table is one scan of the calendar with one aggregate; the windows overlap,
so rows are tagged with the windows they fall in instead of slicing the
calendar once per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import aggregates as A
from marquee.functions import values as V
from marquee.operators import ranking as R

#: Label put before the ``added`` count in upcoming metrics.
ADDED_LABEL = "added "
NOT_AVAILABLE = "n/a"


def _standout_struct() -> F.Column:
    return F.struct("game_id", "game_name", "rating", "added")


def window_summary_by_date(
    calendar: DataFrame, windows=R.DIGEST_WINDOWS, added_label: str = ADDED_LABEL
) -> DataFrame:
    """Five rows per snapshot date: titles, rated titles, mean rating and standout per window.

    Empty windows are kept (0, 0, null, ``n/a``, ``n/a``): the (date, window)
    grid is generated from the distinct dates and left-joined to the aggregate.
    """
    tagged = calendar.select(
        "snapshot_date",
        "game_id",
        "game_name",
        "rating",
        "added",
        F.explode(R.window_memberships(windows)).alias("w"),
        R.recent_standout_key().alias("_rk"),
        R.upcoming_rank_key().alias("_uk"),
    )
    is_recent = F.col("w.bucket") == F.lit("recent")
    tagged = tagged.withColumn("window_order", F.col("w.window_order"))
    # What the windows rank by first, the smallest being the best; a window may hold nothing but nulls.
    value = -F.when(is_recent, F.col("rating")).otherwise(F.col("added").cast("double"))
    window = ["snapshot_date", "window_order"]
    stats = tagged.groupBy(*window).agg(
        F.count("*").alias("titles"),
        A.positive_count("rating").alias("rated_titles"),
        A.positive_mean("rating").alias("avg_rating"),
        F.min(value).alias("_top"),
    )
    # Names can only be compared in sorted rows, so only titles with the top value get there.
    tops = F.broadcast(stats.select(*window, "_top"))
    best = tagged.join(tops, window).where(value.eqNullSafe(F.col("_top"))).groupBy(*window).agg(
        F.min_by(_standout_struct(), F.when(is_recent, F.col("_rk"))).alias("_recent"),
        F.min_by(_standout_struct(), F.when(~is_recent, F.col("_uk"))).alias("_upcoming"),
    )
    stats = stats.join(best, window)
    grid = (
        calendar.select("snapshot_date")
        .distinct()
        .select(
            "snapshot_date",
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(w.order).alias("window_order"),
                            F.lit(w.label).alias("window"),
                            F.lit(w.bucket).alias("window_bucket"),
                        )
                        for w in windows
                    ]
                )
            ),
        )
    )
    joined = grid.join(stats, ["snapshot_date", "window_order"], "left")
    pick = F.when(F.col("window_bucket") == "recent", F.col("_recent")).otherwise(F.col("_upcoming"))
    metric = F.when(
        F.col("window_bucket") == "recent",
        F.concat(F.lit("rating "), V.display_value(pick["rating"], T.DoubleType())),
    ).otherwise(F.concat(F.lit(added_label), V.display_value(pick["added"], T.IntegerType())))
    has_rows = F.coalesce(F.col("titles"), F.lit(0)) > 0
    return joined.select(
        "snapshot_date",
        F.col("window_order").cast("int").alias("window_order"),
        "window",
        F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles"),
        F.coalesce(F.col("rated_titles"), F.lit(0)).cast("bigint").alias("rated_titles"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        F.when(has_rows, pick["game_name"]).otherwise(F.lit(NOT_AVAILABLE)).alias("standout"),
        F.when(has_rows, metric).otherwise(F.lit(NOT_AVAILABLE)).alias("standout_metric"),
    )


def window_summary(calendar: DataFrame, windows=R.DIGEST_WINDOWS, added_label: str = ADDED_LABEL) -> DataFrame:
    """The five-window digest table of a one-date calendar, in window order."""
    return (
        window_summary_by_date(calendar, windows, added_label)
        .drop("snapshot_date")
        .orderBy("window_order")
    )


def _headline_counts() -> list[F.Column]:
    days = F.col("days_from_snapshot")
    recent = F.col("release_bucket") == "recent"
    upcoming = F.col("release_bucket") == "upcoming"
    last_90 = recent & days.between(-90, 0)
    return [
        F.count("*").alias("total_titles"),
        F.count_if(recent & days.between(-30, 0)).alias("last_30_days"),
        F.count_if(last_90).alias("last_90_days"),
        F.count_if(upcoming & days.between(1, 30)).alias("next_30_days"),
        F.count_if(upcoming & days.between(1, 90)).alias("next_90_days"),
        F.count_if(last_90 & (F.col("rating") > 0)).alias("rated_last_90_days"),
    ]


COUNT_COLUMNS = [
    "total_titles",
    "last_30_days",
    "last_90_days",
    "next_30_days",
    "next_90_days",
    "rated_last_90_days",
]


def headline_metrics_by_date(calendar: DataFrame) -> DataFrame:
    """One row per snapshot date with the near-term title counts."""
    agg = calendar.groupBy("snapshot_date").agg(*_headline_counts())
    return agg.select("snapshot_date", *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def headline_metrics(calendar: DataFrame, added_label: str = ADDED_LABEL, by: tuple[str, ...] = ()) -> DataFrame:
    """Digest headline: counts plus the rank-one recent and upcoming titles, one row in all or per ``by``.

    The rank-one titles are found in the same aggregate with ``min_by`` over
    the top-titles orderings, so the calendar is scanned once.
    """
    days = F.col("days_from_snapshot")
    last_90 = (F.col("release_bucket") == "recent") & days.between(-90, 0)
    next_90 = (F.col("release_bucket") == "upcoming") & days.between(1, 90)
    agg = calendar.groupBy(*by).agg(
        *_headline_counts(),
        F.min_by(F.struct("game_name", "rating"), F.when(last_90, R.recent_rank_key())).alias("_best"),
        F.min_by(F.struct("game_name", "added"), F.when(next_90, R.upcoming_rank_key())).alias("_next"),
    )
    best_value = F.col("_best.rating")
    next_value = F.col("_next.added")
    return agg.select(
        *by,
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.when(F.col("_best").isNull(), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("_best.game_name"))
        .alias("best_recent_title"),
        V.labelled_metric(best_value, T.DoubleType(), "").alias("best_recent_metric"),
        F.when(F.col("_next").isNull(), F.lit(NOT_AVAILABLE))
        .otherwise(F.col("_next.game_name"))
        .alias("top_upcoming_title"),
        V.labelled_metric(next_value, T.IntegerType(), added_label).alias("top_upcoming_metric"),
    )


def upcoming_highlights(top: DataFrame, n: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` upcoming top titles as report columns, after those of ``by``."""
    rows = top.where((F.col("title_group") == R.UPCOMING_GROUP) & (F.col("rank_in_group") <= n))
    return select_report_columns(
        rows,
        [*by, "rank_in_group", "game_name", "released", "days_from_snapshot", "primary_platform", "genre_names", "added"],
        {
            "rank_in_group": "rank",
            "game_name": "title",
            "released": "release_date",
            "days_from_snapshot": "days_until_release",
            "primary_platform": "platform",
            "genre_names": "genres",
        },
    ).orderBy(*by, "rank")


def recent_highlights(top: DataFrame, n: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` recent top titles as report columns, all-null columns dropped.

    Dropping columns needs one small aggregate over at most ``n`` rows to learn
    which columns hold a value.  Tables of several reports (``by``) keep all columns.
    """
    rows = top.where((F.col("title_group") == R.RECENT_GROUP) & (F.col("rank_in_group") <= n))
    table = select_report_columns(
        rows.withColumn("days_since_release", F.abs("days_from_snapshot")),
        [*by, "rank_in_group", "game_name", "released", "days_since_release", "primary_platform", "genre_names", "rating"],
        {
            "rank_in_group": "rank",
            "game_name": "title",
            "released": "release_date",
            "primary_platform": "platform",
            "genre_names": "genres",
        },
    )
    return table.orderBy(*by, "rank") if by else drop_all_null_columns(table).orderBy("rank")


def select_report_columns(
    df: DataFrame, columns: list[str], renames: dict[str, str] | None = None, types: dict[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in order, renamed; a column that does not exist is added as null.

    ``types`` gives the type of an added column (string by default).
    """
    renames = renames or {}
    types = types or {}
    present = set(df.columns)
    out = []
    for c in columns:
        target = renames.get(c, c)
        if c in present:
            out.append(F.col(c).alias(target))
        else:
            out.append(F.lit(None).cast(types.get(c, "string")).alias(target))
    return df.select(*out)


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row; an empty input keeps all columns.

    One aggregate counts the non-null values of every column; the schema of
    the result depends on the data, so this runs that aggregate eagerly.
    """
    counts = df.agg(
        F.count("*").alias("__rows"), *[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    ).first()
    if counts is None or counts["__rows"] == 0:
        return df
    keep = [c for i, c in enumerate(df.columns) if counts[f"__n{i}"] > 0]
    return df.select(*keep)


def platform_mix(calendar: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most common primary platforms among titles due in the next 90 days, in all or per ``by``."""
    sliced = R.slice_release_window(calendar, "upcoming", 1, 90)
    platform = F.coalesce(F.col("primary_platform"), F.lit("Unknown")).alias("platform")
    return _most_common(sliced.select(*by, platform), "platform", k, by)


def genre_mix(calendar: DataFrame, k: int = 5, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` most counted genres among titles due in the next 90 days, in all or per ``by``.

    Genres are counted from the comma-joined lists, so a name holding a comma
    counts as its parts.
    """
    sliced = R.slice_release_window(calendar, "upcoming", 1, 90)
    return _most_common(sliced.select(*by, F.explode(V.split_labels("genre_names")).alias("genre")), "genre", k, by)


def _most_common(labels: DataFrame, label: str, k: int, by: tuple[str, ...]) -> DataFrame:
    counts = labels.groupBy(*by, label).agg(F.count("*").cast("bigint").alias("titles"))
    order = [F.col("titles").desc(), F.col(label).asc()]
    if not by:
        return counts.orderBy(*order).limit(k)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return counts.withColumn("place", place).where(F.col("place") <= k).drop("place")


def snapshot_coverage(calendar: DataFrame) -> DataFrame:
    """One row per snapshot date: the recent window start, the date, and the upcoming bounds."""
    return calendar.groupBy("snapshot_date").agg(
        F.min("window_start_date").alias("recent_start"),
        F.max("window_end_date").alias("upcoming_end"),
    ).select(
        "recent_start",
        "snapshot_date",
        F.date_add("snapshot_date", 1).alias("upcoming_start"),
        "upcoming_end",
    )


def positive_stats_by_bucket(calendar: DataFrame) -> DataFrame:
    """Per snapshot date and release bucket: rated titles and their mean rating."""
    return calendar.groupBy("snapshot_date", "release_bucket").agg(
        A.positive_count("rating").alias("rated_titles"),
        A.positive_mean("rating").alias("avg_rating"),
    )
