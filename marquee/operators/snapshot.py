"""Snapshot selection and the typed, renamed view of the snapshot table.

Every model in the package is written per ``snapshot_date``: pass the whole
history to model all dates in one job, or a single date's rows (the usual
case) to model one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.functions import values as V

#: Default link prefix of a title page on the catalog site.
DEFAULT_URL_PREFIX = "https://catalog.example/games/"


def latest_date(raw: DataFrame) -> Column:
    """The greatest ``snapshot_date`` of ``raw``, as an uncorrelated scalar subquery.

    On a table partitioned by ``snapshot_date`` Spark turns the comparison with
    it into a partition filter, so only the newest partition is read.
    """
    return raw.select(F.max("snapshot_date")).scalar()


def latest_snapshot(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Rows of the newest snapshot date, whatever the run status or load order.

    With ``as_of`` the rows of that date are returned instead, which lets a
    backfill or a report of an older date read its own rows; the literal
    comparison is pushed into the Parquet scan.
    """
    if as_of is not None:
        return snapshot_for_date(raw, as_of)
    return raw.where(F.col("snapshot_date") == latest_date(raw))


def snapshot_for_date(raw: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Rows of one requested snapshot date; empty when the date is absent."""
    if isinstance(snapshot_date, str):
        snapshot_date = dt.date.fromisoformat(snapshot_date)
    return raw.where(F.col("snapshot_date") == F.lit(snapshot_date))


def esrb_rating_name(esrb_rating_json: Column | str) -> Column:
    """``$.name`` of the rating-board JSON, the empty string as null."""
    return V.empty_as_null(J.rating_fields(esrb_rating_json)["name"])


def normalize_snapshot(raw: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Typed, renamed snapshot rows (23 columns), one per input row.

    ``name`` becomes ``game_name`` and ``tba`` becomes ``is_tba`` (null as false);
    ``updated_at`` is parsed strictly as an ISO timestamp; the three JSON array
    texts default to ``'[]'``; ``source_url`` and ``esrb_rating_name`` are added.
    """
    return raw.select(
        "snapshot_date",
        "window_start_date",
        "window_end_date",
        "run_id",
        "segment",
        "page_number",
        "game_id",
        "slug",
        F.col("name").alias("game_name"),
        V.source_url("slug", url_prefix).alias("source_url"),
        "released",
        V.false_if_null("tba").alias("is_tba"),
        V.strict_timestamp("updated_at").alias("updated_at"),
        F.col("rating").cast("double").alias("rating"),
        F.col("ratings_count").cast("int").alias("ratings_count"),
        F.col("metacritic").cast("int").alias("metacritic"),
        F.col("added").cast("int").alias("added"),
        V.empty_array_if_null("platforms_json").alias("platforms_json"),
        V.empty_array_if_null("genres_json").alias("genres_json"),
        V.empty_array_if_null("stores_json").alias("stores_json"),
        "esrb_rating_json",
        esrb_rating_name("esrb_rating_json").alias("esrb_rating_name"),
        "background_image_url",
    )


# -- changes between snapshots ---------------------------------------------------------------

#: Kinds of release-date change between two consecutive snapshots of a title.
MOVED_LATER = "later"
MOVED_EARLIER = "earlier"
BECAME_UNDATED = "undated"
BECAME_DATED = "dated"


def with_previous(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Each title's rows with ``previous``: the date and ``columns`` of its previous snapshot date.

    First appearances are left out.  Copies of a (date, title) row are equal,
    so a row that follows one of its own date adds nothing and goes too.  One
    shuffle and one sort, by title.
    """
    held = ["snapshot_date", *columns]
    by_title = Window.partitionBy("game_id").orderBy("snapshot_date")
    rows = raw.select("game_id", *held, F.lag(F.struct(*held)).over(by_title).alias("previous"))
    return rows.where(F.col("previous.snapshot_date") < F.col("snapshot_date"))


def release_date_changes(raw: DataFrame) -> DataFrame:
    """Every change of a title's release date between consecutive snapshot dates it appears in.

    One row per (title, snapshot date) whose ``released`` differs from the
    title's previous snapshot: ``days_moved`` is positive when the release
    slipped later, negative when it moved earlier, null when the title lost
    or gained a date.
    """
    before = F.col("previous.released")
    changed = with_previous(raw, ["name", "released"]).where(~F.col("released").eqNullSafe(before))
    days = F.datediff("released", before).cast("bigint")
    return changed.select(
        "game_id",
        "snapshot_date",
        F.col("previous.snapshot_date").alias("previous_snapshot_date"),
        F.col("name").alias("game_name"),
        before.alias("previous_released"),
        "released",
        days.alias("days_moved"),
        F.when(F.col("released").isNull(), F.lit(BECAME_UNDATED))
        .when(before.isNull(), F.lit(BECAME_DATED))
        .when(days > 0, F.lit(MOVED_LATER))
        .otherwise(F.lit(MOVED_EARLIER))
        .alias("change"),
    )


#: Fields compared between consecutive snapshots of a title, in report order.
TRACKED_FIELDS = ["added", "rating", "ratings_count", "metacritic", "released"]


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """Per title and snapshot date, what moved since the title's previous snapshot.

    One row per (title, date) where at least one tracked field differs
    (nulls compare equal to nulls).  Numeric changes are current minus
    previous (null when either side is null); ``release_moved_days`` is the
    release-date move in days; ``changed_fields`` names the fields that
    differ, comma-joined in :data:`TRACKED_FIELDS` order.
    """
    before = {c: F.col(f"previous.{c}") for c in TRACKED_FIELDS}
    differs = {c: ~F.col(c).eqNullSafe(before[c]) for c in TRACKED_FIELDS}
    changed = with_previous(raw, ["name", *TRACKED_FIELDS]).where(reduce(or_, differs.values()))
    return changed.select(
        "game_id",
        "snapshot_date",
        F.col("previous.snapshot_date").alias("previous_snapshot_date"),
        F.col("name").alias("game_name"),
        (F.col("added") - before["added"]).cast("bigint").alias("added_change"),
        F.round(F.col("rating") - before["rating"], 2).alias("rating_change"),
        (F.col("ratings_count") - before["ratings_count"]).cast("bigint").alias("ratings_count_change"),
        (F.col("metacritic") - before["metacritic"]).cast("bigint").alias("metacritic_change"),
        F.datediff("released", before["released"]).cast("bigint").alias("release_moved_days"),
        F.concat_ws(",", *[F.when(differs[c], F.lit(c)) for c in TRACKED_FIELDS]).alias("changed_fields"),
    )
