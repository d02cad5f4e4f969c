"""Jobs over the whole snapshot history and the archive of older snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import history, outlook, slips
from marquee.operators.snapshot import latest_snapshot
from marquee.plans.refresh import newest_date
from marquee.plans.warehouse import publish_table
from marquee.session import new_run_dir
from marquee.sources import tables


def title_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every archived title with the dates they held."""
    return history.title_versions(tables.snapshot_archive(spark, tables_dir))


def release_date_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the archive's announced release dates held."""
    return history.release_date_reliability(tables.snapshot_archive(spark, tables_dir))


def catalog_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every platform, genre and store ever listed, with its current name."""
    return history.catalog_dimensions(tables.game_snapshots(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run ledger against the snapshot table, day by day."""
    return history.load_audit(tables.game_snapshots(spark, tables_dir), tables.load_runs(spark, tables_dir))


def missing_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gap in the appearances of archived titles."""
    return history.missing_titles(tables.snapshot_archive(spark, tables_dir))


def release_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot's titles per release month, in all and by platform, genre and store."""
    return outlook.release_outlook(latest_snapshot(tables.game_snapshots(spark, tables_dir)))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that the newest snapshot lists under several ids."""
    return outlook.duplicate_titles(latest_snapshot(tables.game_snapshots(spark, tables_dir)))


def release_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rivals of the newest snapshot's titles that are due soon."""
    return outlook.release_clashes(latest_snapshot(tables.game_snapshots(spark, tables_dir)))


def slip_risk(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How likely the release dates announced in one archived snapshot (the newest by default) are to be missed.

    The error on announcements that were not learned from is written beside, in ``slip-risk-*/held_out_error``.
    """
    archive = tables.snapshot_archive(spark, tables_dir)
    as_of = as_of or newest_date(archive)
    if as_of is None:
        return archive.selectExpr("game_id", "released", "CAST(NULL AS double) AS miss_risk").limit(0)
    publish_table(slips.held_out_error(archive, as_of), f"{new_run_dir(spark, 'slip-risk')}/held_out_error")
    return slips.slip_risk(archive, as_of)
