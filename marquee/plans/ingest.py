"""Ingestion: landed pages into snapshot tables, with validation and a run ledger.

One run carries many loads at once. A load is what succeeds or fails as a whole: all
landed pages of a snapshot date, or one recorded page folder (:class:`Load`).

1. the stop rules pick the reached pages (a metadata-only pass);
2. reached records are parsed once, shaped and staged as Parquet under the
   run's staging folder, together with what is wrong with them;
3. each load's outcome is decided from the stage: an empty fetch, a reached
   corrupt page or a rejected record fails the load before the ledger is
   touched; rejected pages and records and unreadable numbers go to quarantine;
4. loads that reach the write get a ``running`` ledger row;
5. loads without repeated game ids replace their partitions of the table
   (dynamic partition overwrite); those with repeated ids are refused,
   as a unique key would refuse them;
6. every run that reached the write gets its final ledger row.

A load that fails keeps its earlier rows.  Rerunning, or resuming after a
stop at any step, replaces the same partitions again, so the table ends the
same as after one clean run (only run ids differ).  Loads of different keys may
run at the same time, from any number of drivers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import values as V
from marquee.operators import joins
from marquee.plans.warehouse import Warehouse, append_ledger, publish_tables, replace_partitions
from marquee.session import shared_dir
from marquee.sources import pages as P

SUMMARY_COLUMNS = ["snapshot_date", "run_id", "status", "failure", "rows_loaded", "pages_fetched", "segments_fetched"]

TRANSITION_COLUMNS = [
    "run_id",
    "snapshot_date",
    "status",
    "started_at",
    "completed_at",
    "window_start_date",
    "window_end_date",
    "pages_fetched",
    "segments_fetched",
    "rows_loaded",
    "error_message",
]

#: Steps after which a run can be asked to stop, to model an interrupted load.
STOP_AFTER_STAGE = "staged"
STOP_AFTER_RUNNING = "running_logged"
STOP_AFTER_WRITE = "written"

_CARRIED = ("shard_id", "page_id", "record_index", "released_ok", "unreadable", "rejected", "record_text")


@dataclass(frozen=True)
class Load:
    """What is loaded or refused as a whole, and whether an unreadable number refuses it."""

    key: tuple[str, ...]
    needs_numbers: bool

    def table(self, wh: Warehouse) -> str:
        return wh.snapshots if self == BY_DATE else wh.folder_snapshots


#: All landed pages of one snapshot date; unreadable numbers are loaded as nulls and traced.
BY_DATE = Load(P.DATE_LOAD, needs_numbers=False)
#: One recorded folder of pages.
BY_FOLDER = Load(P.FOLDER_LOAD, needs_numbers=True)


@dataclass
class CheckedPages:
    """What the rules make of some landed pages, before anything is loaded."""

    reached: DataFrame
    staged: DataFrame
    repeated: DataFrame
    outcomes: DataFrame


@dataclass
class IngestionResult:
    """What one ingestion run did: a summary per load, appended ledger rows, rejects."""

    token: str
    summary: DataFrame
    transitions: DataFrame
    rejects: DataFrame


class IngestionStopped(RuntimeError):
    """Raised when a run is asked to stop part-way (see ``stop_after``)."""


def _timestamp_now() -> F.Column:
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(stamp).cast("timestamp_ntz")


def stage_records(pages: DataFrame, wh: Warehouse, token: str, max_pages: int = P.MAX_PAGES, load: Load = BY_DATE):
    """Reach pages, then parse and shape their records once into the staging folder.

    Returns the reached-page metadata (checkpointed, one row per page) and
    the staged records read back (21 snapshot columns plus page keys and what
    is wrong with a record; its raw text only when it is rejected).
    """
    shared_dir(pages.sparkSession)
    reached = P.bound_pages(pages, max_pages).checkpoint(eager=True)
    checked = P.with_record_checks(P.reached_records(pages, reached))
    rejected = F.col("game_id").isNull() | ~F.col("released_ok")
    if load.needs_numbers:
        rejected = rejected | (F.size("unreadable") > 0)
    checked = checked.withColumn("rejected", rejected).withColumn("record_text", F.when(F.col("rejected"), F.col("record_text")))
    staged = P.shape_records(checked, P.run_id_for(token, *load.key), keep=_CARRIED)
    path = f"{wh.staging(token)}/records"
    staged.write.mode("overwrite").partitionBy("snapshot_date").parquet(path)
    return reached, pages.sparkSession.read.schema(staged.schema).parquet(path)


def check_pages(pages: DataFrame, wh: Warehouse, token: str, max_pages: int = P.MAX_PAGES, load: Load = BY_DATE) -> CheckedPages:
    """Stage the reached records of ``pages`` and decide the outcome of every load."""
    reached, staged = stage_records(pages, wh, token, max_pages, load)
    repeated = P.repeated_ids(staged, load.key).checkpoint(eager=True)
    outcomes = P.load_outcomes(pages, reached, staged, repeated, load.key)
    outcomes = outcomes.withColumn("run_id", P.run_id_for(token, *load.key)).checkpoint(eager=True)
    return CheckedPages(reached, staged, repeated, outcomes)


def quarantine(pages: DataFrame, checked: CheckedPages, wh: Warehouse, token: str, load: Load = BY_DATE) -> DataFrame:
    """Keep what is wrong with checked pages, and return every problem that refuses a load.

    The quarantine folder of ``token`` gets ``rejects`` (these problems), ``pages`` (reached corrupt
    pages with their text), ``records`` (rejected records with theirs) and ``numbers`` (every
    number that cannot be read, whether or not that refuses the load).
    """
    staged = checked.staged
    corrupt = joins.semi_join_checked(pages, checked.reached.where("is_corrupt").select("page_id"), "page_id")
    kept = {
        "rejects": P.ingest_rejects(pages, checked.reached, staged, checked.repeated, load.key),
        "pages": corrupt.select(*P.PAGE, "page_id", "file_name", "body"),
        "records": staged.where("rejected").select(*P.PAGE, "page_id", "record_index", "record_text"),
        "numbers": P.unreadable_numbers(staged),
    }
    return publish_tables({f"{wh.quarantine(token)}/{name}": rows for name, rows in kept.items()})[0]


def _transitions(outcomes: DataFrame, status: F.Column, started: F.Column, completed: F.Column, final: bool) -> DataFrame:
    d = F.col("snapshot_date")
    ok = F.col("failure").isNull()
    zero = F.lit(0)
    error = F.when(
        F.col("failure") == P.DUPLICATE_KEY,
        F.concat(
            F.lit("duplicate key: "),
            F.col("duplicate_ids").cast("string"),
            F.lit(" game_id value(s) repeat within snapshot "),
            d.cast("string"),
        ),
    )
    return outcomes.select(
        "run_id",
        "snapshot_date",
        status.alias("status"),
        started.alias("started_at"),
        completed.alias("completed_at"),
        F.date_sub(d, V.WINDOW_DAYS).alias("window_start_date"),
        F.date_add(d, V.WINDOW_DAYS).alias("window_end_date"),
        (F.when(ok, F.col("pages_fetched")) if final else zero).cast("int").alias("pages_fetched"),
        (F.when(ok, F.col("segments_fetched")) if final else zero).cast("int").alias("segments_fetched"),
        (F.when(ok, F.col("records")) if final else zero).cast("int").alias("rows_loaded"),
        (error if final else F.lit(None).cast("string")).alias("error_message"),
    ).fillna(0, ["pages_fetched", "segments_fetched", "rows_loaded"])


def ingest_pages(
    pages: DataFrame,
    wh: Warehouse,
    token: str | None = None,
    max_pages: int = P.MAX_PAGES,
    stop_after: str | None = None,
    load: Load = BY_DATE,
) -> IngestionResult:
    """Carry out every load in ``pages`` into the warehouse ``wh``.

    ``token`` names the run (run ids are derived from it and the load's key);
    ``stop_after`` ends the run early after the named step, raising
    :class:`IngestionStopped`, which models an interrupted load.
    """
    token = token or uuid.uuid4().hex
    checked = check_pages(pages, wh, token, max_pages, load)
    rejects = quarantine(pages, checked, wh, token, load)
    if stop_after == STOP_AFTER_STAGE:
        raise IngestionStopped(STOP_AFTER_STAGE)

    outcomes = checked.outcomes
    reaches_write = outcomes.where(F.col("failure").isNull() | (F.col("failure") == P.DUPLICATE_KEY))
    started = _timestamp_now()
    running = _transitions(reaches_write, F.lit("running"), started, F.lit(None).cast("timestamp_ntz"), False)
    running_rows = append_ledger(running, wh)
    if stop_after == STOP_AFTER_RUNNING:
        raise IngestionStopped(STOP_AFTER_RUNNING)

    loadable = outcomes.where(F.col("failure").isNull()).select(*load.key)
    to_write = joins.semi_join_checked(checked.staged, loadable, list(load.key))
    replace_partitions(to_write.select(*schemas.SNAPSHOT_COLUMNS, *load.key[1:]), load.table(wh), *load.key)
    if stop_after == STOP_AFTER_WRITE:
        raise IngestionStopped(STOP_AFTER_WRITE)

    completed = _timestamp_now()
    final_status = F.when(F.col("failure").isNull(), F.lit("succeeded")).otherwise(F.lit("failed"))
    final_rows = append_ledger(_transitions(reaches_write, final_status, started, completed, True), wh)

    succeeded = F.col("failure").isNull()
    summary = outcomes.select(
        *load.key,
        "run_id",
        F.when(succeeded, F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
        "failure",
        F.when(succeeded, F.col("records")).otherwise(0).cast("int").alias("rows_loaded"),
        F.when(succeeded, F.col("pages_fetched")).otherwise(0).cast("int").alias("pages_fetched"),
        F.when(succeeded, F.col("segments_fetched")).otherwise(0).cast("int").alias("segments_fetched"),
    )
    return IngestionResult(token, summary, running_rows.unionByName(final_rows), rejects)
