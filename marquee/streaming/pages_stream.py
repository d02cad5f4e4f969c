"""Streaming ingestion of landed page files into the dated snapshot table.

Landed pages arrive as Parquet files in a landing folder (one row per page,
the ``catalog_pages`` shape).  Each micro-batch:

1. stores its pages by date under ``landed_pages/batch_id=N`` (overwritten on a
   replay of the same batch, so a page is never counted twice);
2. takes a baseline of the snapshot-table rows of every date the stream has
   not touched before, once, before anything of that date is rewritten;
3. re-runs the ingestion rules for the dates the batch touched, over every
   page of those dates stored so far (a re-landed copy replaces the earlier
   one by the latest-copy rule); only the partitions of those dates are read;
4. puts a date that now fails validation back to its baseline, so a date that
   passed on partial pages and fails once all its pages are in ends as a
   one-shot load would leave it.

The streaming checkpoint records which files each batch read, so a stopped
stream restarts where it left off without losing or repeating a page.  After
all pages have streamed through, the table equals a one-shot load of the same
pages (run ids aside).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.plans import ingest as I
from marquee.plans import warehouse as W


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class PagesStreamSink:
    """The ``foreachBatch`` function of the page stream, bound to one warehouse."""

    def __init__(self, wh: W.Warehouse, stream_token: str):
        self.wh = wh
        self.token = stream_token

    @property
    def pages_store(self) -> str:
        return f"{self.wh.root}/landed_pages"

    @property
    def baseline_store(self) -> str:
        return f"{self.wh.root}/stream_baseline"

    def _remove_partition(self, spark: SparkSession, snapshot_date) -> None:
        """Drop a date partition that this stream created (the date had no baseline rows)."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.wh.snapshots}/snapshot_date={snapshot_date}")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

    def _baselined_dates(self, spark: SparkSession, batch_id: int) -> DataFrame:
        marker = f"{self.baseline_store}/dates"
        if not _path_exists(spark, marker):
            return spark.createDataFrame([], "snapshot_date date, had_rows boolean")
        return spark.read.schema("snapshot_date date, had_rows boolean, batch_id long").parquet(marker).where(
            F.col("batch_id") < batch_id
        ).select("snapshot_date", "had_rows")

    def _take_baseline(self, spark: SparkSession, touched: list[dt.date], batch_id: int) -> None:
        marker_dir = f"{self.baseline_store}/dates/batch_id={batch_id}"
        if _path_exists(spark, f"{marker_dir}/_SUCCESS"):
            return  # a replay: the baseline of this batch was taken before any write
        known = {row["snapshot_date"] for row in self._baselined_dates(spark, batch_id).collect()}
        new = [date for date in touched if date not in known]
        new_dates = spark.createDataFrame([(date,) for date in new], "snapshot_date date")
        current = W.read_snapshots(spark, self.wh).where(F.col("snapshot_date").isin(new))
        current.write.mode("overwrite").parquet(f"{self.baseline_store}/rows/batch_id={batch_id}")
        stored = spark.read.schema(schemas.GAME_SNAPSHOTS).parquet(f"{self.baseline_store}/rows/batch_id={batch_id}")
        had = stored.groupBy("snapshot_date").agg(F.lit(True).alias("had_rows"))
        markers = new_dates.join(had, "snapshot_date", "left").select(
            "snapshot_date", F.coalesce("had_rows", F.lit(False)).alias("had_rows")
        )
        markers.write.mode("overwrite").parquet(marker_dir)

    def _restore(self, spark: SparkSession, failed: DataFrame, batch_id: int) -> None:
        markers = spark.read.schema("snapshot_date date, had_rows boolean, batch_id long").parquet(
            f"{self.baseline_store}/dates"
        ).where(F.col("batch_id") <= batch_id)
        rows_root = f"{self.baseline_store}/rows"
        baseline = spark.read.schema(_with_batch_id(schemas.GAME_SNAPSHOTS)).parquet(rows_root)
        failed_markers = markers.join(failed, "snapshot_date", "left_semi")
        with_rows = failed_markers.where("had_rows").select("snapshot_date")
        restore_rows = baseline.join(F.broadcast(with_rows), "snapshot_date", "left_semi")
        if not restore_rows.isEmpty():
            W.write_snapshot(restore_rows.select(*schemas.SNAPSHOT_COLUMNS), self.wh)
        for row in failed_markers.where(~F.col("had_rows")).select("snapshot_date").collect():
            self._remove_partition(spark, row["snapshot_date"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The stream's own session: a task keeps a file open per date, so it needs no sort of page bodies.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", W.OPEN_DATES)
        batch.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{self.pages_store}/batch_id={batch_id}")
        stored = spark.read.schema(_with_batch_id(schemas.CATALOG_PAGES)).parquet(self.pages_store)
        # Calendar days: few however many pages a batch holds.
        dates = stored.where((F.col("batch_id") == batch_id) & F.col("snapshot_date").isNotNull())
        touched = [row["snapshot_date"] for row in dates.select("snapshot_date").distinct().collect()]
        if not touched:
            return
        self._take_baseline(spark, touched, batch_id)
        pages = stored.where((F.col("batch_id") <= batch_id) & F.col("snapshot_date").isin(touched))
        result = I.ingest_pages(pages.drop("batch_id"), self.wh, token=f"{self.token}-{batch_id}")
        failed = result.summary.where(F.col("status") == "failed").select("snapshot_date")
        if not failed.isEmpty():
            self._restore(spark, failed, batch_id)


def start_pages_stream(
    spark: SparkSession,
    landing_dir: str,
    wh: W.Warehouse,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming landed page files from ``landing_dir`` into ``wh``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching the folder.  ``files_per_batch`` caps the files
    of one micro-batch (by default a batch takes every new file, since each
    batch re-evaluates the dates it touches).  Restarting with the same
    ``checkpoint_dir`` resumes after the last completed batch.
    """
    reader = spark.readStream.schema(schemas.CATALOG_PAGES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(landing_dir)
    token_path = f"{checkpoint_dir}-token"
    sink = PagesStreamSink(wh, _stream_token(spark, token_path))
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stream_token(spark: SparkSession, path: str) -> str:
    """A token that stays the same across restarts of one stream (stored beside its checkpoint)."""
    if _path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.text(path).first()["value"]
    token = uuid.uuid4().hex
    spark.createDataFrame([(token,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return token
