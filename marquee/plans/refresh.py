"""Reports of chosen snapshot dates, and the whole job from landed pages to published reports.

Dates are refreshed together but stand alone: every model, check and digest table is
grouped by ``snapshot_date``, so one plan serves one date or a backfill of years.  The calendar
is built once and staged; the gate, the top titles, the export and the digest read
the staged copy.  Only dates that pass every gate check are published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import digest as D
from marquee.operators import models as M
from marquee.operators import ranking as R
from marquee.operators import snapshot as S
from marquee.plans import check_jobs, publication
from marquee.plans import warehouse as W
from marquee.plans.ingest import ingest_pages

DATE = "snapshot_date"


@dataclass
class RefreshResult:
    """One row per refreshed date, and the gate's results."""

    summary: DataFrame
    gate: list


def newest_date(snapshots: DataFrame):
    """The greatest snapshot date of the table (one small aggregate)."""
    return snapshots.agg(F.max(DATE)).first()[0]


def digest_tables(calendar: DataFrame, top: DataFrame, by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The digest's tables for a one-date calendar and its top titles, or for each date with ``by``."""
    return {
        "snapshot_coverage": D.snapshot_coverage(calendar),
        "headline_metrics": D.headline_metrics(calendar, by=by),
        "window_summary": D.window_summary_by_date(calendar) if by else D.window_summary(calendar),
        "upcoming_highlights": D.upcoming_highlights(top, by=by),
        "recent_highlights": D.recent_highlights(top, by=by),
        "platform_mix": D.platform_mix(calendar, by=by),
        "genre_mix": D.genre_mix(calendar, by=by),
    }


def publish_marts(calendar: DataFrame, top: DataFrame, wh: W.Warehouse, snapshot_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Replace both marts of a date together and return them read back."""
    spark, version = calendar.sparkSession, uuid.uuid4().hex
    publication.write_tables({"release_calendar": calendar, "top_titles": top}, wh, version)
    publication.commit(spark, wh, version, [snapshot_date], current=snapshot_date)
    return tuple(publication.read_published(spark, wh, name) for name in ("release_calendar", "top_titles"))


def export_calendar_csv(calendar: DataFrame, wh: W.Warehouse, snapshot_date) -> int:
    """Write the calendar export of ``snapshot_date`` as CSV and return its row count."""
    export = calendar.select(*R.EXPORT_COLUMNS)
    return W.write_calendar_csv(export, R.export_order(), wh.export_csv(snapshot_date))


def refresh_dates(
    snapshots: DataFrame,
    wh: W.Warehouse,
    first: dt.date | None = None,
    last: dt.date | None = None,
    url_prefix: str = S.DEFAULT_URL_PREFIX,
    fail_on_gate: bool = False,
    current: dt.date | None = None,
) -> RefreshResult:
    """Model, check and publish the snapshot dates from ``first`` to ``last``, each from its own rows.

    By default all dates of ``snapshots``.  Published dates are replaced as a whole, other
    dates keep what they show, and a date that fails a check publishes nothing.  With
    ``fail_on_gate`` any failure raises, after the dates that passed are published.
    ``current`` becomes the date shown by default, if it passes.
    """
    spark, version = snapshots.sparkSession, uuid.uuid4().hex
    if first or last:
        snapshots = snapshots.where(F.col(DATE).between(first or dt.date.min, last or dt.date.max))
    calendar = W.publish_table(M.release_calendar(snapshots, url_prefix), f"{wh.staging(version)}/release_calendar")
    relations = check_jobs.gate_relations(snapshots, calendar, url_prefix)
    relations["top_titles"] = top = W.publish_table(relations["top_titles"], f"{wh.staging(version)}/top_titles")
    # 26 short rows for each date.
    gate = check_jobs.gate_results(relations, by=(DATE,)).collect()
    dates = {row[DATE] for row in gate if row[DATE] is not None}
    failed = {row[DATE] for row in gate if not row["passed"]}
    passed = sorted(dates - failed)
    if passed:
        shown = F.col(DATE).isin(passed)
        _write_version(calendar.where(shown), top.where(shown), wh, version)
        publication.commit(spark, wh, version, passed, current if current in passed else None)
    if fail_on_gate:
        check_jobs.require_passed(gate)

    counts = calendar.groupBy(DATE).agg(F.count("*").alias("calendar_rows"))
    tops = top.groupBy(DATE).agg(F.count("*").alias("top_titles_rows"))
    failures = spark.createDataFrame(
        [(date, sum(row[DATE] == date and not row["passed"] for row in gate)) for date in dates], f"{DATE} date, gate_failures bigint"
    )
    published = F.col("gate_failures") == 0
    summary = counts.join(F.broadcast(failures), DATE).join(tops, DATE, "left").select(
        DATE,
        "calendar_rows",
        F.coalesce("top_titles_rows", F.lit(0)).cast("bigint").alias("top_titles_rows"),
        "gate_failures",
        published.alias("published"),
        F.when(published, F.col("calendar_rows")).alias("csv_rows"),
    )
    return RefreshResult(summary, gate)


def _write_version(calendar: DataFrame, top: DataFrame, wh: W.Warehouse, version: str) -> None:
    """Write all that is shown for the dates of a calendar."""
    clustered = calendar.repartitionByRange(DATE, "game_id").sortWithinPartitions(DATE, "released")
    marts = {"release_calendar": clustered, "top_titles": top}
    publication.write_tables(marts | digest_tables(calendar, top, by=(DATE,)), wh, version)
    W.write_dated_csv(calendar.select(*R.EXPORT_COLUMNS), R.export_order(), f"{wh.version(version)}/game_release_calendar_csv")


def full_refresh(
    pages: DataFrame,
    wh: W.Warehouse,
    url_prefix: str = S.DEFAULT_URL_PREFIX,
    snapshot_date: dt.date | None = None,
    fail_on_gate: bool = False,
) -> RefreshResult:
    """Ingest landed pages, then refresh the newest date, or ``snapshot_date``, and make it current.

    The one-row summary also tells what was loaded. A date without rows is reported as
    failing one check.
    """
    spark = pages.sparkSession
    ingestion = ingest_pages(pages, wh)
    loaded = ingestion.summary.where(F.col("status") == "succeeded").agg(
        F.count("*").cast("bigint").alias("dates_loaded"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
    snapshots = W.read_snapshots(spark, wh)
    as_of = snapshot_date or newest_date(snapshots)
    result = refresh_dates(snapshots, wh, as_of, as_of, url_prefix, fail_on_gate, current=as_of)
    zero = lambda name, otherwise=0: F.coalesce(name, F.lit(otherwise)).cast("bigint").alias(name)
    summary = loaded.withColumn(DATE, F.lit(as_of).cast("date")).join(result.summary, DATE, "left").select(
        DATE,
        "dates_loaded",
        "rows_loaded",
        zero("calendar_rows"),
        zero("top_titles_rows"),
        zero("gate_failures", 1),
        F.coalesce("published", F.lit(False)).alias("published"),
        "csv_rows",
    )
    return RefreshResult(summary, result.gate)
