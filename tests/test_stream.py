"""Streaming ingestion ends where a one-shot load of the same pages ends, across a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import ingest as I
from marquee.plans import warehouse as W
from marquee.streaming.pages_stream import PagesStreamSink, start_pages_stream

from pages_fixture import D1, D2, build, pages_frame

CONTENT = [c for c in schemas.SNAPSHOT_COLUMNS if c != "run_id"]


def _content(df):
    return sorted((tuple(r) for r in df.select(*CONTENT).collect()), key=repr)


def _warehouse(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    wh = W.Warehouse(root)
    W.bootstrap(spark, tables_dir, wh)
    return wh


def test_stream_matches_one_shot_load_after_restart(spark, small_dir):
    rows = build()
    # First arrival: everything but D2's truncated page 2, so D2 first loads from its good page 1.
    late = [r for r in rows if r[1] == D2 and r[4] == 2]
    early = [r for r in rows if r not in late]
    assert late

    wh = _warehouse(spark, small_dir)
    landing = f"{wh.root}/landing"
    checkpoint = f"{wh.root}/_checkpoint"
    spark.createDataFrame(early, schemas.CATALOG_PAGES).coalesce(1).write.parquet(f"{landing}/a")
    start_pages_stream(spark, f"{landing}/*/*.parquet", wh, checkpoint).awaitTermination()
    middle = W.read_snapshots(spark, wh)
    assert middle.where(F.col("snapshot_date") == D2).count() == 1

    spark.createDataFrame(late, schemas.CATALOG_PAGES).coalesce(1).write.parquet(f"{landing}/b")
    start_pages_stream(spark, f"{landing}/*/*.parquet", wh, checkpoint).awaitTermination()
    streamed = W.read_snapshots(spark, wh)

    once_wh = _warehouse(spark, small_dir)
    I.ingest_pages(pages_frame(spark), once_wh)
    once = W.read_snapshots(spark, once_wh)
    assert _content(streamed) == _content(once)
    assert streamed.where(F.col("snapshot_date") == D2).count() == 0
    assert streamed.where(F.col("snapshot_date") == D1).count() == 7


def test_batches_are_stored_by_date_without_sorting_their_pages(spark, small_dir):
    session = spark.newSession()
    sink = PagesStreamSink(_warehouse(spark, small_dir), "t")
    sink(session.createDataFrame(build(), schemas.CATALOG_PAGES), 0)
    # Spark sorts rows before a write by date unless a task may keep several files open.
    assert int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == W.OPEN_DATES
    assert session.read.parquet(sink.pages_store).count() == len(build())
