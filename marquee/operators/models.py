"""Release models: bridges of nested platforms/genres/stores, cohorts, summaries, calendar.

All functions take snapshot rows (one or many dates) and key their output by
``(snapshot_date, game_id)``.  The calendar is built per row, without any
shuffle: because that key is unique, unnesting, regrouping and joining back on
it equals sorting and de-duplicating each row's own name arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.functions import values as V
from marquee.operators.snapshot import DEFAULT_URL_PREFIX, esrb_rating_name

KEY = ["snapshot_date", "game_id"]

UNKNOWN_PLATFORM = "Unknown"


# -- bridges ---------------------------------------------------------------------


def _named(name_col):
    return F.col(name_col).isNotNull()


def game_platforms(raw: DataFrame) -> DataFrame:
    """Platform bridge: one row per element of ``platforms_json`` with a non-empty name.

    Repeated elements give repeated rows; empty strings become null; the
    element's ``released_at`` is read as an ISO date.
    """
    exploded = raw.select(*KEY, F.explode(J.platform_elements("platforms_json")).alias("e"))
    return exploded.select(
        *KEY,
        J.to_bigint(F.col("e.platform.id")).alias("platform_id"),
        V.empty_as_null("e.platform.slug").alias("platform_slug"),
        V.empty_as_null("e.platform.name").alias("platform_name"),
        V.iso_date_or_null("e.released_at").alias("platform_released_at"),
    ).where(_named("platform_name"))


def game_genres(raw: DataFrame) -> DataFrame:
    """Genre bridge: one row per element of ``genres_json`` with a non-empty name."""
    exploded = raw.select(*KEY, F.explode(J.genre_elements("genres_json")).alias("e"))
    return exploded.select(
        *KEY,
        J.to_bigint(F.col("e.id")).alias("genre_id"),
        V.empty_as_null("e.slug").alias("genre_slug"),
        V.empty_as_null("e.name").alias("genre_name"),
    ).where(_named("genre_name"))


def game_stores(raw: DataFrame) -> DataFrame:
    """Store bridge: one row per element of ``stores_json`` whose store has a name.

    ``store_id`` is the store object's id, not the element's own id.
    """
    exploded = raw.select(*KEY, F.explode(J.store_elements("stores_json")).alias("e"))
    return exploded.select(
        *KEY,
        J.to_bigint(F.col("e.store.id")).alias("store_id"),
        V.empty_as_null("e.store.slug").alias("store_slug"),
        V.empty_as_null("e.store.name").alias("store_name"),
    ).where(_named("store_name"))


def rank_platforms(platforms: DataFrame) -> DataFrame:
    """Number each title's platform bridge rows 1, 2, ... by name in code-point order."""
    w = Window.partitionBy(*KEY).orderBy(F.col("platform_name").asc_nulls_last())
    return platforms.select(
        *KEY,
        "platform_name",
        F.row_number().over(w).cast("bigint").alias("platform_rank"),
    )


# -- summaries -------------------------------------------------------------------


def platform_summary(platforms: DataFrame) -> DataFrame:
    """Per title with a named platform: the code-point-first name and the sorted distinct list.

    ``min`` gives the first name directly, so no ranking window is needed.
    """
    return platforms.groupBy(*KEY).agg(
        F.min("platform_name").alias("primary_platform"),
        F.array_join(F.array_sort(F.collect_set("platform_name")), ", ").alias("platform_names"),
    )


def genre_summary(genres: DataFrame) -> DataFrame:
    """Per title with a named genre: its distinct genre names, sorted, joined by ``', '``."""
    return genres.groupBy(*KEY).agg(
        F.array_join(F.array_sort(F.collect_set("genre_name")), ", ").alias("genre_names")
    )


# -- cohorts and calendar ----------------------------------------------------------


def release_cohorts(raw: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Classify each title as recent, upcoming or tba against its own snapshot date."""
    return raw.select(
        "snapshot_date",
        "window_start_date",
        "window_end_date",
        "game_id",
        "slug",
        F.col("name").alias("game_name"),
        V.source_url("slug", url_prefix).alias("source_url"),
        "released",
        V.release_month("released").alias("release_month"),
        V.false_if_null("tba").alias("is_tba"),
        V.release_bucket("snapshot_date", "released").alias("release_bucket"),
        V.day_offset("snapshot_date", "released").alias("days_from_snapshot"),
        "rating",
        "ratings_count",
        "metacritic",
        "added",
        esrb_rating_name("esrb_rating_json").alias("esrb_rating_name"),
        "background_image_url",
    )


def release_calendar(raw: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Release calendar, one row per input title, computed row by row (no shuffle).

    ``primary_platform`` is the code-point-smallest non-empty platform name or
    ``Unknown``; ``platform_names``/``genre_names`` are the sorted distinct
    non-empty names joined by ``', '``, null when there are none.
    """
    with_names = raw.select(
        "*",
        J.platform_names("platforms_json").alias("_platforms"),
        J.genre_names("genres_json").alias("_genres"),
    )
    return with_names.select(
        "snapshot_date",
        "window_start_date",
        "window_end_date",
        "game_id",
        "slug",
        F.col("name").alias("game_name"),
        V.source_url("slug", url_prefix).alias("source_url"),
        "released",
        V.release_month("released").alias("release_month"),
        V.release_bucket("snapshot_date", "released").alias("release_bucket"),
        V.day_offset("snapshot_date", "released").alias("days_from_snapshot"),
        *_name_list_columns(),
        "rating",
        "ratings_count",
        "metacritic",
        "added",
        esrb_rating_name("esrb_rating_json").alias("esrb_rating_name"),
        "background_image_url",
    )


def _name_list_columns() -> list[F.Column]:
    """``primary_platform``, ``platform_names`` and ``genre_names`` from the parsed name arrays."""
    return [
        F.coalesce(F.try_element_at("_platforms", F.lit(1)), F.lit(UNKNOWN_PLATFORM)).alias("primary_platform"),
        J.join_names(F.col("_platforms")).alias("platform_names"),
        J.join_names(F.col("_genres")).alias("genre_names"),
    ]


def ranking_calendar(raw: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """The calendar columns rankings filter and order on, with the raw platform and genre JSON.

    Rankings keep a few rows per date out of many; carrying the JSON text and
    adding the name lists (:func:`with_name_lists`) after the cut parses the
    JSON of the kept rows only.
    """
    return raw.select(
        "snapshot_date",
        "game_id",
        F.col("name").alias("game_name"),
        V.source_url("slug", url_prefix).alias("source_url"),
        "released",
        V.release_bucket("snapshot_date", "released").alias("release_bucket"),
        V.day_offset("snapshot_date", "released").alias("days_from_snapshot"),
        "rating",
        "metacritic",
        "added",
        "platforms_json",
        "genres_json",
    )


def with_name_lists(df: DataFrame) -> DataFrame:
    """Replace ``platforms_json``/``genres_json`` by the calendar's three name-list columns."""
    parsed = df.select(
        "*",
        J.platform_names("platforms_json").alias("_platforms"),
        J.genre_names("genres_json").alias("_genres"),
    )
    keep = [c for c in df.columns if c not in ("platforms_json", "genres_json")]
    return parsed.select(*keep, *_name_list_columns())
