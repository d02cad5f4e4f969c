"""Jobs over the dated snapshot table.

Each job takes a SparkSession and the folder holding the tables, reads what it
needs with explicit schemas and returns a lazy DataFrame.  "Latest" jobs model
the rows of the greatest ``snapshot_date``; "by date" jobs model every date of
the history in one pass, each date against its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import json as J
from marquee.functions import values as V
from marquee.operators import digest as D
from marquee.operators import models as M
from marquee.operators import quality as Q
from marquee.operators import ranking as R
from marquee.operators import snapshot as S
from marquee.sources import tables

URL_PREFIX = S.DEFAULT_URL_PREFIX


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_snapshot(tables.game_snapshots(spark, tables_dir))


def _latest_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.release_calendar(_latest(spark, tables_dir), URL_PREFIX)


def _latest_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_calendar(_latest(spark, tables_dir), URL_PREFIX)


# -- snapshot selection and normalization ------------------------------------------------


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the newest snapshot date."""
    return _latest(spark, tables_dir)


def snapshot_for_date(spark: SparkSession, tables_dir: str, snapshot_date: str = "2026-10-12") -> DataFrame:
    """Raw rows of one requested snapshot date."""
    return S.snapshot_for_date(tables.game_snapshots(spark, tables_dir), snapshot_date)


def normalize_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, renamed rows of the newest snapshot date."""
    return S.normalize_snapshot(_latest(spark, tables_dir), URL_PREFIX)


# -- bridges, summaries, cohorts and calendar ---------------------------------------------


def game_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.game_platforms(_latest(spark, tables_dir))


def game_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.game_genres(_latest(spark, tables_dir))


def game_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.game_stores(_latest(spark, tables_dir))


def rank_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rank_platforms(M.game_platforms(_latest(spark, tables_dir)))


def platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.platform_summary(M.game_platforms(_latest(spark, tables_dir)))


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.genre_summary(M.game_genres(_latest(spark, tables_dir)))


def release_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.release_cohorts(_latest(spark, tables_dir), URL_PREFIX)


def release_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release calendar mart of the newest snapshot date."""
    return _latest_calendar(spark, tables_dir)


def release_calendar_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release calendar of every snapshot date in one job."""
    return M.release_calendar(tables.game_snapshots(spark, tables_dir), URL_PREFIX)


# -- ranking ------------------------------------------------------------------------------


def top_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_recent(_latest_ranking(spark, tables_dir))


def top_upcoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_upcoming(_latest_ranking(spark, tables_dir))


def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_titles(_latest_ranking(spark, tables_dir))


def top_titles_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both top-ten groups of every snapshot date in one job."""
    return R.top_titles(M.ranking_calendar(tables.game_snapshots(spark, tables_dir), URL_PREFIX))


def top_titles_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_titles_head(R.top_titles(_latest_ranking(spark, tables_dir)))


def slice_release_window(
    spark: SparkSession, tables_dir: str, bucket: str = "upcoming", lo: int = 1, hi: int = 90
) -> DataFrame:
    return R.slice_release_window(_latest_calendar(spark, tables_dir), bucket, lo, hi)


def standout_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.standout_title(_latest_calendar(spark, tables_dir))


def calendar_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.calendar_export(_latest_calendar(spark, tables_dir))


def segment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selection the list API is asked for, applied to the newest titles."""
    return R.segment_records(_latest(spark, tables_dir))


# -- digest -------------------------------------------------------------------------------


def window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.window_summary(_latest_calendar(spark, tables_dir))


def window_summary_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    calendar = M.release_calendar(tables.game_snapshots(spark, tables_dir), URL_PREFIX)
    return D.window_summary_by_date(calendar)


def headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.headline_metrics(_latest_calendar(spark, tables_dir))


def headline_metrics_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.headline_metrics_by_date(
        M.release_cohorts(tables.game_snapshots(spark, tables_dir), URL_PREFIX)
    )


def upcoming_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.upcoming_highlights(R.top_titles(_latest_ranking(spark, tables_dir)))


def recent_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.recent_highlights(R.top_titles(_latest_ranking(spark, tables_dir)))


def platform_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.platform_mix(_latest_calendar(spark, tables_dir))


def genre_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.genre_mix(_latest_calendar(spark, tables_dir))


def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.snapshot_coverage(_latest(spark, tables_dir).select(
        "snapshot_date", "window_start_date", "window_end_date"
    ))


def positive_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohorts = M.release_cohorts(_latest(spark, tables_dir), URL_PREFIX)
    return D.positive_stats_by_bucket(cohorts).select("release_bucket", "avg_rating")


def positive_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohorts = M.release_cohorts(_latest(spark, tables_dir), URL_PREFIX)
    return D.positive_stats_by_bucket(cohorts).select("release_bucket", "rated_titles")


def select_report_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.select_report_columns(
        S.normalize_snapshot(_latest(spark, tables_dir), URL_PREFIX),
        ["game_id", "game_name", "released", "days_until_release"],
        {"game_name": "title", "released": "release_date"},
        {"days_until_release": "bigint"},
    )


def drop_all_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.drop_all_null_columns(_latest_calendar(spark, tables_dir))


# -- column functions ---------------------------------------------------------------------


def json_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed values at paths of each newest title's rating-board JSON."""
    latest = _latest(spark, tables_dir)
    return latest.select(
        "game_id",
        J.json_extract("esrb_rating_json", "$.id", "bigint").alias("esrb_rating_id"),
        J.json_extract("esrb_rating_json", "$.name").alias("esrb_rating_name"),
        J.json_extract("esrb_rating_json", "$.slug").alias("esrb_rating_slug"),
    )


def null_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    return latest.select(
        "game_id",
        V.false_if_null("tba").alias("is_tba"),
        V.empty_array_if_null("platforms_json").alias("platforms_json"),
        V.empty_array_if_null("genres_json").alias("genres_json"),
        V.empty_array_if_null("stores_json").alias("stores_json"),
        S.esrb_rating_name("esrb_rating_json").alias("esrb_rating_name"),
    )


def strict_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly typed update times and numbers of every snapshot row (bad text fails)."""
    raw = tables.game_snapshots(spark, tables_dir)
    return raw.select(
        "snapshot_date",
        "game_id",
        V.strict_timestamp("updated_at").alias("updated_at"),
        F.col("rating").cast("double").alias("rating"),
        F.col("ratings_count").cast("int").alias("ratings_count"),
        F.col("metacritic").cast("int").alias("metacritic"),
        F.col("added").cast("int").alias("added"),
    )


def source_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    return latest.select("game_id", "slug", V.source_url("slug", URL_PREFIX).alias("source_url"))


def release_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    return latest.select("game_id", "released", V.release_month("released").alias("release_month"))


def day_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    days = V.day_offset("snapshot_date", "released")
    return latest.select(
        "game_id", days.alias("days_from_snapshot"), F.abs(days).cast("bigint").alias("days_abs")
    )


def split_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each newest title's joined genre list split back into labels, with positions."""
    latest = _latest(spark, tables_dir)
    joined = J.join_names(J.genre_names("genres_json"))
    return latest.select("game_id", F.posexplode(V.split_labels(joined)).alias("pos", "label")).select(
        "game_id", (F.col("pos") + 1).cast("int").alias("position"), "label"
    )


def display_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir)
    return latest.select(
        "game_id",
        V.display_value("rating", T.DoubleType()).alias("rating_text"),
        V.display_value("added", T.IntegerType()).alias("added_text"),
        V.display_value("released", T.DateType()).alias("released_text"),
        V.display_value(V.strict_timestamp("updated_at"), T.TimestampNTZType()).alias("updated_text"),
        V.display_value(V.false_if_null("tba"), T.BooleanType()).alias("tba_text"),
    )


# -- checks on the snapshot table -----------------------------------------------------------

RAW_NOT_NULL = [
    "snapshot_date",
    "window_start_date",
    "window_end_date",
    "run_id",
    "segment",
    "page_number",
    "game_id",
    "name",
]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(tables.game_snapshots(spark, tables_dir), RAW_NOT_NULL)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_unique(tables.game_snapshots(spark, tables_dir), ["snapshot_date", "game_id"])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    segments = Q.check_accepted_values(
        tables.game_snapshots(spark, tables_dir), tables.GAME_SNAPSHOTS, "segment", ["recent", "upcoming"]
    )
    statuses = Q.check_accepted_values(
        tables.load_runs(spark, tables_dir), tables.LOAD_RUNS, "status", ["running", "succeeded", "failed"]
    )
    return segments.unionByName(statuses)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_relationships(
        tables.game_snapshots(spark, tables_dir),
        "run_id",
        tables.load_runs(spark, tables_dir),
        "run_id",
        "snapshot_rows",
    )


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_null_keys(_latest_calendar(spark, tables_dir))


# -- history ---------------------------------------------------------------------------------


def release_date_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date moves of every title between consecutive snapshots of the whole history."""
    return S.release_date_changes(tables.game_snapshots(spark, tables_dir))


def added_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date, the ten near-term titles that gained the most adds since their last snapshot."""
    return R.added_momentum(tables.game_snapshots(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved for each title between its consecutive snapshots, over the whole history."""
    return S.snapshot_changes(tables.game_snapshots(spark, tables_dir))
