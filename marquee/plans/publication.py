"""Publishing: everything that is shown for a snapshot date changes together.

A run writes the marts, exports and digest tables of its dates into a version folder of its
own. They show once a manifest is committed that names that version for those dates: one
small file, created whole or not at all. A run that stops before leaves what was published
readable and in step, and dates that a run did not publish keep their version. Runs may publish
at the same time; each commit builds on the one before. Version folders are kept, so readers
that started earlier can finish.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.warehouse import Warehouse, publish_tables
from marquee.sources import files


class NotPublished(LookupError):
    """Raised when a snapshot date has no published version."""


@dataclass(frozen=True)
class Manifest:
    """Which version shows each snapshot date, and which date shows when none is named."""

    number: int = 0
    current: str | None = None
    versions: dict[str, str] = field(default_factory=dict)


def manifest(spark: SparkSession, wh: Warehouse) -> Manifest:
    """The last committed manifest; an empty one before the first."""
    names = files.names(spark, wh.manifests)
    if not names:
        return Manifest()
    last = max(names, key=lambda name: int(name.removesuffix(".json")))
    return Manifest(**json.loads(files.read(spark, f"{wh.manifests}/{last}")))


def commit(spark: SparkSession, wh: Warehouse, version: str, dates: Iterable[dt.date], current: dt.date | None = None) -> Manifest:
    """Show ``version`` for ``dates``; ``current``, if given, becomes the date shown by default."""
    shown = {str(date): version for date in dates}
    while True:
        last = manifest(spark, wh)
        default = str(current) if current else last.current or max(shown, default=None)
        new = replace(last, number=last.number + 1, current=default, versions=last.versions | shown)
        if files.write_new(spark, f"{wh.manifests}/{new.number}.json", json.dumps(asdict(new))):
            return new


def write_tables(tables: dict[str, DataFrame], wh: Warehouse, version: str) -> None:
    """Write tables of a version by name; ``snapshot_date`` tells their reports apart."""
    publish_tables({f"{wh.version(version)}/{name}": rows for name, rows in tables.items()})


def read_published(spark: SparkSession, wh: Warehouse, name: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """A published table of one date, by default the current one."""
    shown = manifest(spark, wh)
    date = str(snapshot_date) if snapshot_date else shown.current
    if date not in shown.versions:
        raise NotPublished(f"nothing is published for {date or 'any date'}")
    rows = spark.read.parquet(f"{wh.version(shown.versions[date])}/{name}")
    return rows.where(F.col("snapshot_date") == F.lit(date).cast("date"))


def published_csv(spark: SparkSession, wh: Warehouse, snapshot_date: dt.date) -> str:
    """The folder that holds the published calendar CSV of a date."""
    version = manifest(spark, wh).versions.get(str(snapshot_date))
    if version is None:
        raise NotPublished(f"nothing is published for {snapshot_date}")
    return f"{wh.version(version)}/game_release_calendar_csv/day={snapshot_date}"
