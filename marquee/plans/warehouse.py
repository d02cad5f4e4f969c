"""The snapshot warehouse: dated snapshot table, append-only run ledger, marts and exports.

Layout under a root folder (a shared file system or object store path)::

    game_snapshots/snapshot_date=YYYY-MM-DD/   Parquet, one partition per date
    folder_snapshots/snapshot_date=.../shard_id=.../   the same rows of recorded folders, one partition each
    load_runs/                                 Parquet, append-only ledger log, one folder per append
    ledger_claims/                             who owns which ledger positions
    exports/game_release_calendar_YYYY-MM-DD.csv/
    versions/, manifests/                      published marts, exports and digests (see ``publication``)

Loads replace whole date partitions with dynamic partition overwrite, so a
rerun never appends to a date and other dates are never touched.  The ledger
is never updated in place: each state change of a run is a new row, and the
current state is derived from the log.  Loads of different dates may write at the
same time: each replaces its own partitions and claims its ledger positions first.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.sources import files, tables


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/game_snapshots"

    @property
    def folder_snapshots(self) -> str:
        return f"{self.root}/folder_snapshots"

    @property
    def ledger_claims(self) -> str:
        return f"{self.root}/ledger_claims"

    @property
    def ledger(self) -> str:
        return f"{self.root}/load_runs"

    @property
    def manifests(self) -> str:
        return f"{self.root}/manifests"

    def version(self, name: str) -> str:
        return f"{self.root}/versions/{name}"

    def staging(self, token: str) -> str:
        return f"{self.root}/_staging/{token}"

    def quarantine(self, token: str) -> str:
        return f"{self.root}/quarantine/{token}"

    def export_csv(self, snapshot_date: dt.date | str) -> str:
        return f"{self.root}/exports/{calendar_csv_name(snapshot_date)}"


def calendar_csv_name(snapshot_date: dt.date | str) -> str:
    return f"game_release_calendar_{snapshot_date}.csv"


# -- snapshot table ------------------------------------------------------------------------


def read_snapshots(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The snapshot table in its 21-column order (the partition column is read from paths)."""
    return spark.read.schema(schemas.GAME_SNAPSHOTS).parquet(wh.snapshots).select(*schemas.SNAPSHOT_COLUMNS)


def read_folder_snapshots(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Snapshot rows loaded from recorded folders, each with its folder's number as ``shard_id``."""
    schema = T.StructType([*schemas.GAME_SNAPSHOTS.fields, T.StructField("shard_id", T.LongType())])
    return spark.read.schema(schema).parquet(wh.folder_snapshots).select(*schemas.SNAPSHOT_COLUMNS, "shard_id")


def write_snapshot(records: DataFrame, wh: Warehouse) -> None:
    """Replace the partitions of the dates present in ``records``; leave every other date."""
    replace_partitions(records.select(*schemas.SNAPSHOT_COLUMNS), wh.snapshots, "snapshot_date")


def replace_partitions(rows: DataFrame, path: str, *keys: str) -> None:
    """Replace the partitions of ``path`` that ``rows`` have rows for, each as a whole.

    Rows are range-partitioned on the keys and ``game_id`` before the write:
    each task covers few partitions, so few files are written, and one
    holding a large share of the rows is split over several tasks instead of
    landing in one.  Inside each file rows are sorted by release date, so
    Parquet min/max statistics let release-window filters skip row groups.
    """
    writer = _clustered(rows, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).parquet(path)


def _clustered(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartitionByRange(*keys, "game_id").sortWithinPartitions(*keys, "released")


# -- run ledger ----------------------------------------------------------------------------


def read_ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(schemas.LOAD_RUNS).option("recursiveFileLookup", True).parquet(wh.ledger)


def append_ledger(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Append transitions to the ledger, numbered, and return them; existing rows are never rewritten.

    Positions are claimed first and rows go to a folder of their own, so appends at the same
    time neither share a position nor disturb each other.
    """
    rows = rows.checkpoint(eager=True)
    first = claim_positions(rows.sparkSession, wh, rows.count())
    numbered = number_transitions(rows, first).select(*[f.name for f in schemas.LOAD_RUNS.fields])
    return publish_table(numbered, f"{wh.ledger}/{uuid.uuid4().hex}")


def claim_positions(spark: SparkSession, wh: Warehouse, count: int) -> int:
    """Claim ``count`` ledger positions in a row and return the first.

    A claim is a file named by its first position that holds the one after its last. Everyone
    tries for the position after the last claim, and only one can create that file.
    """
    while True:
        claims = files.names(spark, wh.ledger_claims)
        if claims:
            first = int(files.read(spark, f"{wh.ledger_claims}/{max(claims, key=int)}"))
        else:
            started = files.names(spark, wh.ledger)
            first = 1 + (read_ledger(spark, wh).agg(F.max("log_id")).first()[0] or 0 if started else 0)
        if count == 0 or files.write_new(spark, f"{wh.ledger_claims}/{first}", str(first + count)):
            return first


def number_transitions(rows: DataFrame, first_log_id: int) -> DataFrame:
    """Give ledger rows consecutive positions from ``first_log_id``, in date order.

    ``rows`` holds one narrow transition per load.
    """
    w = Window.orderBy("snapshot_date", "run_id")
    return rows.withColumn("log_id", (F.row_number().over(w) + F.lit(first_log_id - 1)).cast("bigint"))


def ingestion_runs(ledger: DataFrame) -> DataFrame:
    """Current state of every run: its row with the greatest ``log_id``, unfiltered.

    A partial ``max_by`` per run happens map-side, so identical repeated log
    rows cost nothing extra in the shuffle.
    """
    state = F.struct(*[F.col(c) for c in schemas.RUN_STATE_COLUMNS])
    return (
        ledger.groupBy("run_id")
        .agg(F.max_by(state, F.col("log_id")).alias("s"))
        .select(*[F.col(f"s.{c}").alias(c) for c in schemas.RUN_STATE_COLUMNS])
    )


# -- bootstrap -----------------------------------------------------------------------------


#: Dates that one task writes at the same time when a history is copied or arriving pages are stored.
OPEN_DATES = 100


def bootstrap(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Create a warehouse from an exported snapshot history and ledger.

    The history is rewritten partitioned by ``snapshot_date``; the ledger log
    is copied as is (repeated log rows included).  A task keeps a file open for each
    date it meets, so rows are neither shuffled nor sorted; only a task that meets more
    than ``OPEN_DATES`` sorts the rest of its rows.
    """
    copying = spark.newSession()
    copying.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_DATES)
    history = tables.game_snapshots(copying, tables_dir)
    history.write.mode("overwrite").partitionBy("snapshot_date").parquet(wh.snapshots)
    tables.load_runs(spark, tables_dir).write.mode("overwrite").parquet(f"{wh.ledger}/history")


# -- marts, exports and digest tables -------------------------------------------------------


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: White space is kept, a null is an empty field, quotes are doubled.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def publish_tables(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Replace the tables at some paths, all at the same time, and return them read back in order.

    Small independent writes mostly wait for the scheduler, so they share that time.
    """
    with ThreadPoolExecutor(max(len(tables), 1)) as writers:
        return list(writers.map(publish_table, tables.values(), tables))


def write_calendar_csv(export: DataFrame, order: list, path: str) -> int:
    """Write export rows as CSV in ``order`` and return the number of data rows.

    The output is a folder of part files whose names follow the global sort
    order; each part starts with the header line.  Rows are counted by an
    observation of the write itself, not by a second pass.
    """
    seen = Observation("calendar_csv")
    # Observed above the sort: the sort's sampling job must not count rows too.
    ordered = export.orderBy(*order).observe(seen, F.count(F.lit(1)).alias("rows"))
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(seen.get["rows"])


def write_dated_csv(export: DataFrame, order: list, path: str) -> None:
    """Write the export rows of many dates as CSV, each date in ``order`` in a folder ``day=YYYY-MM-DD``."""
    dated = export.withColumn("day", F.col("snapshot_date"))
    ordered = dated.repartitionByRange("day", *order).sortWithinPartitions("day", *order)
    ordered.write.options(**CSV_OPTIONS).partitionBy("day").csv(path)
