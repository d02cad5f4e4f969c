"""Readers of the warehouse tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

GAME_SNAPSHOTS = "game_snapshots"
CATALOG_PAGES = "catalog_pages"
LOAD_RUNS = "load_runs"
SNAPSHOT_ARCHIVE = "snapshot_archive"
PAGE_FOLDERS = "page_folders"

_SCHEMAS = {
    GAME_SNAPSHOTS: schemas.GAME_SNAPSHOTS,
    CATALOG_PAGES: schemas.CATALOG_PAGES,
    LOAD_RUNS: schemas.LOAD_RUNS,
    SNAPSHOT_ARCHIVE: schemas.GAME_SNAPSHOTS,
    PAGE_FOLDERS: schemas.PAGE_FOLDERS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def game_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GAME_SNAPSHOTS)


def catalog_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_PAGES)


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAD_RUNS)


def snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT_ARCHIVE)


def page_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_FOLDERS)
