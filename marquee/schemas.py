"""Schemas of the warehouse tables, the landed page files and the page envelope.

Every reader in the package passes one of these explicitly; nothing is inferred
from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Dated snapshot history: one row per title per snapshot date.
GAME_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("window_start_date", T.DateType()),
        T.StructField("window_end_date", T.DateType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("released", T.DateType()),
        T.StructField("tba", T.BooleanType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ratings_count", T.IntegerType()),
        T.StructField("metacritic", T.IntegerType()),
        T.StructField("added", T.IntegerType()),
        T.StructField("platforms_json", T.StringType()),
        T.StructField("genres_json", T.StringType()),
        T.StructField("stores_json", T.StringType()),
        T.StructField("esrb_rating_json", T.StringType()),
        T.StructField("background_image_url", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in GAME_SNAPSHOTS.fields]

#: Append-only load ledger as stored: one row per state change of a run.
LOAD_RUNS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("completed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("window_start_date", T.DateType()),
        T.StructField("window_end_date", T.DateType()),
        T.StructField("pages_fetched", T.IntegerType()),
        T.StructField("segments_fetched", T.IntegerType()),
        T.StructField("rows_loaded", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

#: Current state of a run, as exposed by the ledger view (no log position).
RUN_STATE_COLUMNS = [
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

#: Landed list-API page files, one row per landed file.
CATALOG_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("shard_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Files of recorded page folders, one row per file.
PAGE_FOLDERS = T.StructType(
    [
        T.StructField("as_of_date", T.DateType()),
        T.StructField("folder_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Nested arrays read from the snapshot's JSON text columns, only the fields used.
PLATFORM_ELEMENTS = (
    "array<struct<platform: struct<id: string, name: string, slug: string>, released_at: string>>"
)
GENRE_ELEMENTS = "array<struct<id: string, name: string, slug: string>>"

#: The same arrays with only the name fields, for name lists: the parser skips
#: every other field instead of building it.
PLATFORM_NAMES_ONLY = "array<struct<platform: struct<name: string>>>"
GENRE_NAMES_ONLY = "array<struct<name: string>>"
STORE_NAMES_ONLY = "array<struct<store: struct<name: string>>>"
STORE_ELEMENTS = "array<struct<store: struct<id: string, name: string, slug: string>>>"
RATING_OBJECT = "struct<id: string, name: string, slug: string>"
