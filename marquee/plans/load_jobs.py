"""Jobs that write: loads into a warehouse, the run ledger, marts, exports and the digest.

Each job works in a new warehouse folder under the session's shared folder
(``spark.checkpoint.dir``), created from the exported history in
``tables_dir``; the exported tables themselves are only read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import values as V
from marquee.operators import models as M
from marquee.operators import ranking as R
from marquee.operators import snapshot as S
from marquee.plans import ingest as I
from marquee.plans import refresh as E
from marquee.plans import warehouse as W
from marquee.session import new_run_dir
from marquee.sources import pages as P
from marquee.sources import tables


def open_warehouse(spark: SparkSession, tables_dir: str) -> W.Warehouse:
    """A new warehouse under the shared folder, holding the exported history and ledger."""
    wh = W.Warehouse(new_run_dir(spark, "warehouse"))
    W.bootstrap(spark, tables_dir, wh)
    return wh


def _load(spark: SparkSession, tables_dir: str) -> tuple[W.Warehouse, I.IngestionResult]:
    wh = open_warehouse(spark, tables_dir)
    return wh, I.ingest_pages(tables.catalog_pages(spark, tables_dir), wh)


def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed date; one summary row per date."""
    _, result = _load(spark, tables_dir)
    return result.summary.select(*I.SUMMARY_COLUMNS)


def load_page_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load recorded page folders, each on its own; one summary row per folder."""
    wh = W.Warehouse(new_run_dir(spark, "folders"))
    pages = P.folder_pages(tables.page_folders(spark, tables_dir))
    summary = I.ingest_pages(pages, wh, load=I.BY_FOLDER).summary
    return summary.select(
        F.col("snapshot_date").alias("as_of_date"),
        F.col("shard_id").alias("folder_id"),
        "status",
        "failure",
        "rows_loaded",
        "pages_fetched",
        "segments_fetched",
    )


def load_snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table after loading the landed pages."""
    wh, _ = _load(spark, tables_dir)
    return W.read_snapshots(spark, wh)


def parallel_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed date by a writer of its own, all at the same time; the ledger rows they append.

    Writers share one snapshot table and one ledger, as backfills from several drivers do.
    """
    wh = open_warehouse(spark, tables_dir)
    landed = tables.catalog_pages(spark, tables_dir)
    # One writer per calendar day; each job is Spark's.
    dates = [row[0] for row in P.landed_dates(landed).collect()]
    with ThreadPoolExecutor(max(len(dates), 1)) as writers:
        loads = list(writers.map(lambda date: I.ingest_pages(landed.where(F.col("snapshot_date") == F.lit(date)), wh), dates))
    appended = [load.transitions for load in loads] or [W.read_ledger(spark, wh).limit(0)]
    return reduce(DataFrame.union, appended).select("log_id", "run_id", "snapshot_date", "status", "rows_loaded")


def record_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger transitions one load appends."""
    _, result = _load(spark, tables_dir)
    return result.transitions.select(*I.TRANSITION_COLUMNS)


LEDGER_AFTER_LOAD_COLUMNS = [
    "run_id",
    "snapshot_date",
    "started_at",
    "completed_at",
    "status",
    "window_start_date",
    "window_end_date",
    "pages_fetched",
    "segments_fetched",
    "rows_loaded",
    "error_message",
]


def ledger_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every old and new run after a load."""
    wh, _ = _load(spark, tables_dir)
    return W.ingestion_runs(W.read_ledger(spark, wh)).select(*LEDGER_AFTER_LOAD_COLUMNS)


def ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run of the exported ledger."""
    return W.ingestion_runs(tables.load_runs(spark, tables_dir))


def rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table after interrupted loads followed by a complete one.

    The first run loads the earlier half of the landed dates and stops after
    writing them, before its final ledger rows; the second run covers every
    date and stops after logging ``running``; the third runs to the end.
    """
    wh = open_warehouse(spark, tables_dir)
    pages = tables.catalog_pages(spark, tables_dir)
    bounds = pages.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
    if bounds["lo"] is not None:
        middle = bounds["lo"] + dt.timedelta(days=(bounds["hi"] - bounds["lo"]).days // 2)
        for subset, stop in (
            (pages.where(F.col("snapshot_date") <= F.lit(middle)), I.STOP_AFTER_WRITE),
            (pages, I.STOP_AFTER_RUNNING),
        ):
            try:
                I.ingest_pages(subset, wh, stop_after=stop)
            except I.IngestionStopped:
                pass
    I.ingest_pages(pages, wh)
    return W.read_snapshots(spark, wh)


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the calendar and top-titles marts of the newest date, replacing them; count them back."""
    wh = W.Warehouse(new_run_dir(spark, "marts"))
    history = tables.game_snapshots(spark, tables_dir)
    as_of = E.newest_date(history)
    calendar = M.release_calendar(S.snapshot_for_date(history, as_of))
    calendar_mart, top_mart = E.publish_marts(calendar, R.top_titles(calendar), wh, as_of)
    counts = calendar_mart.agg(F.count("*").alias("c")).crossJoin(top_mart.agg(F.count("*").alias("t")))
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("release_calendar").alias("mart"), F.col("c").cast("bigint").alias("rows")),
                F.struct(F.lit("top_titles").alias("mart"), F.col("t").cast("bigint").alias("rows")),
            )
        )
    )


def export_calendar_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the newest date's calendar export as CSV; return the date and row count."""
    wh = W.Warehouse(new_run_dir(spark, "export"))
    raw = tables.game_snapshots(spark, tables_dir)
    as_of = E.newest_date(raw)
    calendar = M.release_calendar(S.snapshot_for_date(raw, as_of))
    rows = E.export_calendar_csv(calendar, wh, as_of)
    return spark.createDataFrame([(as_of, rows)], "snapshot_date date, rows bigint")


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, model the newest date, gate, and publish marts, CSV and digest tables."""
    wh = open_warehouse(spark, tables_dir)
    return E.full_refresh(tables.catalog_pages(spark, tables_dir), wh).summary


def backfill_reports(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Publish the reports of archived snapshot dates, all of them unless bounded; one row per date."""
    wh = W.Warehouse(new_run_dir(spark, "backfill"))
    return E.refresh_dates(tables.snapshot_archive(spark, tables_dir), wh, first, last).summary


# -- the digest as one report ------------------------------------------------------------

REPORT_SCHEMA = "section string, position int, item string, value string"


def _rows_as_items(df: DataFrame, section: str, label_col: str | None = None, order_col: str | None = None) -> DataFrame:
    """Flatten a small report table into (section, position, item, value) text rows.

    ``position`` orders lines by the table's own order column, then by field.
    """
    fields = [f for f in df.schema.fields if f.name != label_col]
    values = [
        F.struct(F.lit(f.name).alias("field"), V.display_value(F.col(f.name), f.dataType).alias("text"))
        for f in fields
    ]
    label = F.col(label_col).cast("string") if label_col else F.lit(section)
    order = F.col(order_col).cast("int") if order_col else F.lit(0)
    exploded = df.select(
        label.alias("_label"), order.alias("_order"), F.posexplode(F.array(*values)).alias("_field", "v")
    )
    return exploded.select(
        F.lit(section).alias("section"),
        (F.col("_order") * 100 + F.col("_field") + 1).cast("int").alias("position"),
        F.concat_ws(" / ", "_label", "v.field").alias("item"),
        F.col("v.text").alias("value"),
    )


def release_digest(spark: SparkSession, tables_dir: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """The stakeholder digest of one date (the newest unless given) as one table of report lines.

    Sections: coverage, headline counts, the five-window table, upcoming and
    recent highlights, platform mix and genre mix; each value is display text.
    The date's calendar is written once and every section reads it.
    """
    history = tables.game_snapshots(spark, tables_dir)
    calendar = W.publish_table(
        M.release_calendar(S.latest_snapshot(history, snapshot_date)), f"{new_run_dir(spark, 'digest')}/release_calendar"
    )
    top = R.top_titles(calendar)
    parts = E.digest_tables(calendar, top)
    sections = [
        _rows_as_items(parts["snapshot_coverage"], "coverage"),
        _rows_as_items(parts["headline_metrics"], "headline"),
        _rows_as_items(parts["window_summary"], "windows", "window", "window_order"),
        _rows_as_items(parts["upcoming_highlights"], "upcoming_highlights", "title", "rank"),
        _rows_as_items(parts["recent_highlights"], "recent_highlights", "title", "rank"),
        _rows_as_items(_ranked(parts["platform_mix"], "platform"), "platform_mix", "platform", "rank"),
        _rows_as_items(_ranked(parts["genre_mix"], "genre"), "genre_mix", "genre", "rank"),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def _ranked(mix: DataFrame, label: str) -> DataFrame:
    """Number the rows of a small top-k mix table by count, then label."""
    w = Window.orderBy(F.col("titles").desc(), F.col(label).asc())
    return mix.withColumn("rank", F.row_number().over(w))
