"""Jobs over the landed list-API pages (``catalog_pages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import ingest as I
from marquee.plans import warehouse as W
from marquee.session import new_run_dir
from marquee.sources import pages as P
from marquee.sources import tables


def read_json_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page with its parsed envelope; corrupt bodies flagged, not failed."""
    return P.read_json_pages(tables.catalog_pages(spark, tables_dir))


def bound_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages the fetch rules reach in each page sequence."""
    return P.bound_pages(tables.catalog_pages(spark, tables_dir))


def fetch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = tables.catalog_pages(spark, tables_dir)
    return P.fetch_stats(pages, P.bound_pages(pages))


def fetch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page sequence: pages landed and reached, records read and the reported count."""
    return P.fetch_coverage(tables.catalog_pages(spark, tables_dir))


def check_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed date: records reached, and whether the fetch is empty."""
    stats = fetch_stats(spark, tables_dir)
    return stats.select("snapshot_date", "records", (F.col("records") == 0).alias("is_empty"))


def snapshot_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_window(P.landed_dates(tables.catalog_pages(spark, tables_dir)))


def shaped_records(pages: DataFrame) -> DataFrame:
    """Typed snapshot rows of the reached records of every date that passes the checks.

    Repeated ids are kept: a unique key refuses them only when they are written.
    """
    checked = I.check_pages(pages, W.Warehouse(new_run_dir(pages.sparkSession, "records")), uuid.uuid4().hex)
    fine = checked.outcomes.where(F.col("failure").isNull() | (F.col("failure") == P.DUPLICATE_KEY))
    # One row per landed snapshot date (a calendar day): small by construction.
    rows = checked.staged.join(F.broadcast(fine.select("snapshot_date")), "snapshot_date", "left_semi")
    return rows.select(*schemas.SNAPSHOT_COLUMNS)


def shape_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows of every loadable landed date."""
    return shaped_records(tables.catalog_pages(spark, tables_dir))


def union_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent and upcoming records of each fetch together, repeats kept."""
    both = shape_records(spark, tables_dir).where(F.col("segment").isin("recent", "upcoming"))
    return both.select("snapshot_date", "segment", "page_number", "game_id")


def canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested record values of reached records serialized as canonical JSON text."""
    return shape_records(spark, tables_dir).select(
        "snapshot_date",
        "segment",
        "page_number",
        "game_id",
        "platforms_json",
        "genres_json",
        "stores_json",
        "esrb_rating_json",
    )


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reason a landed date cannot load; the rejected pages and records go to quarantine."""
    pages, wh, token = tables.catalog_pages(spark, tables_dir), W.Warehouse(new_run_dir(spark, "rejects")), uuid.uuid4().hex
    return I.quarantine(pages, I.check_pages(pages, wh, token), wh, token)


def unreadable_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number in recorded page folders that cannot be read, with its place and text.

    All folders count, also those that do not load for other reasons.
    """
    pages = P.folder_pages(tables.page_folders(spark, tables_dir))
    records = P.with_record_checks(P.reached_records(pages, P.bound_pages(pages)))
    return P.unreadable_numbers(records).withColumnsRenamed({"snapshot_date": "as_of_date", "shard_id": "folder_id"})
