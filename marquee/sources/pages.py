"""Landed list-API pages: envelope parsing, the fetch stop rules, record shaping.

A landed page is one JSON object ``{count, next, previous, results: [...]}``.
The walk over a page sequence ``(snapshot_date, shard_id, segment)`` runs on
page metadata only (a few bytes per page); the page bodies are joined back to
the reached pages afterwards, so bodies cross the network at most once.
Records stay VARIANT until they are shaped, which keeps an absent key apart
from an explicit JSON null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import json as J
from marquee.functions import values as V
from marquee.operators import joins

#: A page body read as a list of one object.  ``results`` stays text until its
#: records are counted or read, so no value of one field makes the page corrupt.
ENVELOPE_SCHEMA = "array<struct<count: variant, next: variant, results: string>>"

SEQUENCE = ["snapshot_date", "shard_id", "segment"]
PAGE = SEQUENCE + ["page_number"]

#: What is loaded or refused as a whole: all landed pages of a date, or one recorded folder.
DATE_LOAD = ("snapshot_date",)
FOLDER_LOAD = ("snapshot_date", "shard_id")

#: Pages a fetch reads per sequence, and the label of a title without a name.
MAX_PAGES = 3
UNKNOWN_TITLE = "Unknown title"

SEGMENTS = ("recent", "upcoming")

#: What a page file that lies flat in its folder is called; any other file is no page.
FLAT_NAME_PATTERN = r"^(recent|upcoming)_page_([1-9][0-9]*)\.json\z"

FILE_NAME_PATTERN = r"(?:(\d{4}-\d{2}-\d{2})/shard=(\d+)/)?(recent|upcoming)_page_(\d+)\.json$"


# -- reading -------------------------------------------------------------------------


def landed_files(
    spark: SparkSession, root: str, snapshot_date: dt.date | None = None, shard_id: int | None = None
) -> DataFrame:
    """Read landed page files under ``root`` into the ``catalog_pages`` shape.

    Files are named ``{date}/shard={id}/{segment}_page_{n}.json``; date,
    shard, segment and page number come from the path, ``fetched_at`` from the
    file's modification time and ``page_id`` from a hash of the path.  Each
    file is read whole, as UTF-8 text; no date filter is applied.

    Files that lie flat in one folder take ``snapshot_date`` and ``shard_id``
    from the arguments.  A page file that cannot be placed fails the query.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*_page_*.json")
        .text(root, wholetext=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
    )

    def part(i: int) -> Column:
        return F.regexp_extract("path", FILE_NAME_PATTERN, i)

    def placed(value: Column, data_type: str) -> Column:
        problem = F.concat(F.lit("no date, shard or segment known for page file "), F.col("path"))
        return F.coalesce(value, F.raise_error(problem).cast(data_type))

    return raw.select(
        F.xxhash64("path").alias("page_id"),
        placed(F.coalesce(F.try_to_date(part(1)), F.lit(snapshot_date).cast("date")), "date").alias("snapshot_date"),
        placed(F.coalesce(part(2).try_cast("bigint"), F.lit(shard_id).cast("bigint")), "bigint").alias("shard_id"),
        placed(F.nullif(part(3), F.lit("")), "string").alias("segment"),
        part(4).try_cast("int").alias("page_number"),
        F.regexp_extract("path", r"((?:\d{4}-\d{2}-\d{2}/shard=\d+/)?[^/]+)$", 1).alias("file_name"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        "body",
    )


def folder_files(spark: SparkSession, folder: str, as_of_date: dt.date, folder_id: int) -> DataFrame:
    """The files directly in one recorded folder, each whole, for :func:`folder_pages`.

    The as-of date and the folder's number come from the caller, not from the path.
    Files in folders below it are not read.
    """
    files = spark.read.text(folder, wholetext=True)
    return files.select(
        F.lit(as_of_date).cast("date").alias("as_of_date"),
        F.lit(folder_id).cast("bigint").alias("folder_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
    )


def folder_pages(files: DataFrame) -> DataFrame:
    """The page files of recorded folders, in the shape of landed pages.

    ``files`` has ``as_of_date``, ``folder_id``, ``file_name`` and ``body``. A page is called
    ``{segment}_page_{n}.json``. Notes, backup copies and other files become rows without page
    number and body, which no rule reaches; so a folder without pages is still known. The
    folder takes the place of the shard.
    """
    part = lambda i: F.nullif(F.regexp_extract("file_name", FLAT_NAME_PATTERN, i), F.lit(""))
    return files.select(
        F.xxhash64("as_of_date", "folder_id", "file_name").alias("page_id"),
        F.col("as_of_date").alias("snapshot_date"),
        F.col("folder_id").alias("shard_id"),
        part(1).alias("segment"),
        part(2).try_cast("int").alias("page_number"),
        "file_name",
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.when(part(1).isNotNull(), F.col("body")).alias("body"),
    )


def parse_envelope(pages: DataFrame) -> DataFrame:
    """Add the parsed envelope of each page body.

    ``is_corrupt`` is true when the body is not one JSON object (truncated text, an
    HTML error page, an empty body, text after the object).  ``results`` holds the text
    of each record (empty when missing, null or not an array; null when corrupt),
    ``result_count`` its size, ``has_next`` whether ``next`` is a non-empty string,
    ``count`` the envelope's count.
    """
    parsed = pages.withColumn("_env", F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ENVELOPE_SCHEMA))
    first = F.get("_env", F.lit(0))
    # Pages are often only counted, which needs no text of their records.
    result_count = F.coalesce(F.json_array_length(first["results"]), F.lit(0))
    good = F.coalesce((F.size("_env") == 1) & first.isNotNull(), F.lit(False))
    results = F.coalesce(F.from_json(first["results"], "array<string>"), F.array().cast("array<string>"))
    next_text = F.when(F.schema_of_variant(first["next"]) == "STRING", F.try_variant_get(first["next"], "$", "string"))
    return parsed.select(
        *[c for c in pages.columns],
        (~good).alias("is_corrupt"),
        F.when(good, results).alias("results"),
        F.when(good, result_count).cast("int").alias("result_count"),
        F.when(good, F.coalesce(next_text != F.lit(""), F.lit(False))).alias("has_next"),
        F.when(good, F.try_variant_get(first["count"], "$", "bigint")).alias("count"),
    )


def read_json_pages(pages: DataFrame) -> DataFrame:
    """Every landed page with its envelope; corrupt bodies are kept as flagged rows."""
    return parse_envelope(pages).select(
        "page_id",
        "snapshot_date",
        "shard_id",
        "segment",
        "page_number",
        "is_corrupt",
        "result_count",
        "has_next",
        "count",
    )


# -- the fetch stop rules ----------------------------------------------------------------


def page_metadata(pages: DataFrame) -> DataFrame:
    """Keys, arrival and envelope summary of each page, without its body."""
    return parse_envelope(pages).select(
        "page_id", *PAGE, "fetched_at", "is_corrupt", "result_count", "has_next", "count"
    )


def bound_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The pages a fetch reaches in each ``(snapshot_date, shard_id, segment)`` sequence.

    Of re-landed copies of a page, the latest ``fetched_at`` counts (ties: the
    greatest ``page_id``).  From page 1, while ``page_number <= max_pages``:
    stop before a missing or empty page; keep a page, then stop if its
    ``next`` is null or empty; a corrupt page is kept and ends the walk.

    Both windows share the ``(snapshot_date, shard_id, segment)`` partitioning,
    so the walk costs one shuffle of page metadata.
    """
    return walk_pages(page_metadata(pages), max_pages)


def walk_pages(meta: DataFrame, max_pages: int = MAX_PAGES, extra: tuple[str, ...] = ()) -> DataFrame:
    """The stop rules of :func:`bound_pages` over page metadata; ``extra`` columns are carried.

    The latest copy of each page is chosen by an aggregate, so re-landed
    copies collapse map-side before any shuffle, however many there are;
    the walk then sees at most ``max_pages`` rows per sequence.
    """
    meta = meta.where(F.col("page_number").between(1, max_pages))
    values = [c for c in meta.columns if c not in PAGE]
    arrival = F.struct(F.col("fetched_at").isNotNull(), F.col("fetched_at"), F.col("page_id"))
    latest = (
        meta.groupBy(*PAGE)
        .agg(F.max_by(F.struct(*values), arrival).alias("_copy"))
        .select(*PAGE, *[F.col(f"_copy.{c}").alias(c) for c in values])
    )
    stops = F.col("is_corrupt") | (F.col("result_count") == 0) | ~F.col("has_next")
    walk = Window.partitionBy(*SEQUENCE).orderBy("page_number")
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    walked = latest.select(
        "*",
        F.row_number().over(walk).alias("_seq"),
        F.coalesce(F.max(stops.cast("int")).over(before), F.lit(0)).alias("_stopped"),
    )
    reached = (F.col("page_number") == F.col("_seq")) & (F.col("_stopped") == 0) & (
        F.col("is_corrupt") | (F.col("result_count") > 0)
    )
    return walked.where(reached).select(
        *PAGE,
        "page_id",
        "is_corrupt",
        F.when(~F.col("is_corrupt"), F.col("result_count")).alias("result_count"),
        *extra,
    )


def record_texts(body: Column) -> Column:
    """The text of each record of a good page body, cut out in one pass; null without records.

    Only ``results`` that are themselves text which holds an array take a second pass.
    """

    def results(data_type: str) -> Column:
        page = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<results: {data_type}>>")
        return F.get(page, F.lit(0))["results"]

    return F.coalesce(results("array<string>"), F.from_json(results("string"), "array<string>"))


def reached_records(pages: DataFrame, reached: DataFrame) -> DataFrame:
    """One row per record of a reached, non-corrupt page, as VARIANT, with its page keys.

    A record that cannot be read (a repeated key, say) is a null ``record``; every record
    keeps its ``record_text``.

    The reached pages are a metadata table; they are broadcast only when
    their row count is checked to be small, otherwise joined by a shuffle.
    """
    keep = reached.where(~F.col("is_corrupt")).select("page_id")
    bodies = pages.select("page_id", *PAGE, "body")
    joined = joins.semi_join_checked(bodies, keep, "page_id")
    records = joined.select(*PAGE, "page_id", F.posexplode(record_texts(F.col("body"))).alias("record_index", "record_text"))
    return records.withColumn("record", F.try_parse_json("record_text"))


# -- per-date statistics ----------------------------------------------------------------


def fetch_coverage(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per landed page sequence: how much of what the service reported the fetch read.

    ``pages_landed`` counts distinct landed page numbers, ``pages_reached``
    and ``records`` what the stop rules read, ``reported_count`` the
    envelope ``count`` of the reached first page.  ``more_pages`` is true
    when the walk stopped at the page cap while the service offered a next
    page; ``short_fetch`` when fewer records were read than reported.

    Page metadata is parsed once and checkpointed (a few bytes per page); both
    the landed counts and the walk read it.
    """
    meta = page_metadata(pages).checkpoint(eager=True)
    landed = meta.groupBy(*SEQUENCE).agg(F.count_distinct("page_number").cast("bigint").alias("pages_landed"))
    reached = walk_pages(meta, max_pages, extra=("has_next", "count"))
    per_seq = reached.groupBy(*SEQUENCE).agg(
        F.count("*").cast("bigint").alias("pages_reached"),
        F.coalesce(F.sum("result_count"), F.lit(0)).cast("bigint").alias("records"),
        F.max(F.when((F.col("page_number") == 1) & ~F.col("is_corrupt"), F.col("count"))).alias("reported_count"),
        F.bool_or((F.col("page_number") == max_pages) & F.coalesce("has_next", F.lit(False))).alias("more_pages"),
    )
    joined = landed.join(per_seq, SEQUENCE, "left")
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    return joined.select(
        *SEQUENCE,
        "pages_landed",
        F.coalesce("pages_reached", F.lit(0)).cast("bigint").alias("pages_reached"),
        records.alias("records"),
        F.col("reported_count").cast("bigint").alias("reported_count"),
        F.coalesce("more_pages", F.lit(False)).alias("more_pages"),
        F.coalesce(F.col("reported_count") > records, F.lit(False)).alias("short_fetch"),
    )


def landed_dates(pages: DataFrame) -> DataFrame:
    return pages.select("snapshot_date").distinct()


def fetch_stats(pages: DataFrame, reached: DataFrame, load: tuple[str, ...] = DATE_LOAD) -> DataFrame:
    """Per load (a landed date unless told otherwise): reached pages holding records, segments with records, records."""
    good = reached.where(~F.col("is_corrupt") & (F.col("result_count") > 0))
    stats = good.groupBy(*load).agg(
        F.count("*").cast("bigint").alias("pages_fetched"),
        F.count_distinct("segment").cast("int").alias("segments_fetched"),
        F.sum("result_count").cast("bigint").alias("records"),
    )
    return pages.select(*load).distinct().join(stats, list(load), "left").select(
        *load,
        F.coalesce("pages_fetched", F.lit(0)).cast("bigint").alias("pages_fetched"),
        F.coalesce("segments_fetched", F.lit(0)).cast("int").alias("segments_fetched"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def snapshot_window(dates: DataFrame, days: int = V.WINDOW_DAYS) -> DataFrame:
    """Recent and upcoming date ranges around each as-of date (fixed day counts)."""
    d = F.col("snapshot_date")
    return dates.select(
        "snapshot_date",
        F.date_sub(d, days).alias("recent_start"),
        d.alias("recent_end"),
        F.date_add(d, 1).alias("upcoming_start"),
        F.date_add(d, days).alias("upcoming_end"),
        F.date_sub(d, days).alias("window_start_date"),
        F.date_add(d, days).alias("window_end_date"),
    )


# -- record fields --------------------------------------------------------------------------


#: The fields of a record that are looked at more than once; the others are read where they are used.
FIELDS = ("id", "name", "released", "rating", "ratings_count", "metacritic", "added", "platforms", "genres", "stores", "esrb_rating")

#: The record's numbers, and how text may spell them; outer white space is allowed.
_INTEGER, _DECIMAL = r"[+-]?[0-9]+", r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
NUMBERS = {"rating": ("double", _DECIMAL), "ratings_count": ("int", _INTEGER), "metacritic": ("int", _INTEGER), "added": ("int", _INTEGER)}


def _field(key: str) -> Column:
    """The VARIANT at ``$.key``; SQL null when the key is absent."""
    return F.col(f"_{key}")


def _kind(key: str) -> Column:
    """The type name of a field's value."""
    return F.col(f"_{key}_kind")


def with_fields(records: DataFrame) -> DataFrame:
    """Add the :data:`FIELDS` of ``record`` as columns of their own, and the types of those that may have several.

    Each is taken out of the record once, however many expressions look at it.
    """
    fields = records.select("*", *[F.variant_get("record", f"$.{key}", "variant").alias(f"_{key}") for key in FIELDS])
    return fields.select("*", *[F.schema_of_variant(_field(key)).alias(f"_{key}_kind") for key in ("id", "released", *NUMBERS)])


def _present(value: Column) -> Column:
    """True when a key is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def _as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def record_game_id() -> Column:
    """The record's ``id`` as bigint when it is an integer or integer text, else null."""
    idv, kind = _field("id"), _kind("id")
    text = _as_text(idv)
    as_double = F.try_variant_get(idv, "$", "double")
    return (
        F.when(~_present(idv), F.lit(None).cast("bigint"))
        .when(kind.isin(*_INTEGRAL_TYPES), F.try_variant_get(idv, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast("bigint"))
        .when(kind.startswith("DECIMAL") & (as_double == F.floor(as_double)), F.try_variant_get(idv, "$", "bigint"))
    )


def record_released() -> Column:
    """``released`` as a date; absent, null or empty is null (validity is separate)."""
    return V.iso_date_or_null(_as_text(_field("released")))


def record_released_ok() -> Column:
    """True when ``released`` is absent, null, empty or an ISO ``yyyy-MM-dd`` date."""
    rv = _field("released")
    text = _as_text(rv)
    is_text = _kind("released") == F.lit("STRING")
    valid_date = is_text & text.rlike(V.ISO_DATE_PATTERN) & F.try_to_date(text, V.ISO_DATE).isNotNull()
    return ~_present(rv) | (is_text & (text == F.lit(""))) | valid_date


def _number_text(key: str) -> Column:
    return F.regexp_replace(_as_text(_field(key)), V.UNICODE_EDGE_SPACE, "")


def number_readable(key: str) -> Column:
    """True when a number is absent, null, a JSON number, or text that spells one."""
    kind, (_, spelled) = _kind(key), NUMBERS[key]
    is_number = kind.isin(*_INTEGRAL_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    return ~_present(_field(key)) | is_number | ((kind == "STRING") & _number_text(key).rlike(f"^({spelled})$"))


def record_number(key: str) -> Column:
    """A number in its column's type; null when it is absent, null or unreadable."""
    data_type, _ = NUMBERS[key]
    value = F.when(_kind(key) == "STRING", _number_text(key).try_cast(data_type)).otherwise(F.try_variant_get(_field(key), "$", data_type))
    return F.when(number_readable(key), value)


def record_unreadable() -> Column:
    """The record's numbers that cannot be read: ``field`` and ``value_text``, the text unchanged."""

    def entry(key: str) -> Column:
        text = F.when(_kind(key) == "STRING", _as_text(_field(key))).otherwise(F.to_json(_field(key)))
        return F.when(~number_readable(key), F.struct(F.lit(key).alias("field"), text.alias("value_text")))

    return F.array_compact(F.array(*map(entry, NUMBERS)))


def with_record_checks(records: DataFrame) -> DataFrame:
    """Add the record's fields, ``game_id``, whether ``released`` is valid, and the ``unreadable`` numbers."""
    return with_fields(records).select(
        "*",
        record_game_id().alias("game_id"),
        record_released_ok().alias("released_ok"),
        record_unreadable().alias("unreadable"),
    )


def unreadable_numbers(records: DataFrame) -> DataFrame:
    """One row per unreadable number of checked records, with its place (``record_number`` counts from 1)."""
    place = (F.col("record_index") + 1).cast("int").alias("record_number")
    return records.select(*PAGE, place, "game_id", F.inline("unreadable")).select(
        *PAGE, "record_number", "field", "game_id", "value_text"
    )


def run_id_for(token: str, *load: Column | str) -> Column:
    """A UUID-formatted run id, the same on every recomputation for one token and load."""
    h = F.sha2(F.concat_ws("/", F.lit(token), *(F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in load)), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def shape_records(
    checked: DataFrame, run_id: Column, window_days: int = V.WINDOW_DAYS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed 21-column snapshot rows from checked records.

    ``name``: absent gives ``Unknown title``, JSON null stays null.  ``tba``:
    null or absent is false.  Numbers given as numeric text are read as
    numbers, unreadable ones as null.  Nested values are serialized as JSON text; null or absent arrays
    become ``'[]'``, a null rating object stays null.  Columns named in
    ``keep`` are carried after the 21.
    """
    name_v = _field("name")

    def as_text(key: str) -> Column:
        return F.try_variant_get("record", f"$.{key}", "string")

    d = F.col("snapshot_date")
    return checked.select(
        "snapshot_date",
        F.date_sub(d, window_days).alias("window_start_date"),
        F.date_add(d, window_days).alias("window_end_date"),
        run_id.alias("run_id"),
        "segment",
        F.col("page_number").cast("int").alias("page_number"),
        F.col("game_id").cast("bigint").alias("game_id"),
        as_text("slug").alias("slug"),
        F.when(name_v.isNull(), F.lit(UNKNOWN_TITLE))
        .otherwise(_as_text(name_v))
        .alias("name"),
        record_released().alias("released"),
        F.coalesce(F.try_variant_get("record", "$.tba", "boolean"), F.lit(False)).alias("tba"),
        as_text("updated").alias("updated_at"),
        record_number("rating").alias("rating"),
        record_number("ratings_count").alias("ratings_count"),
        record_number("metacritic").alias("metacritic"),
        record_number("added").alias("added"),
        J.canonical_json(_field("platforms"), "[]").alias("platforms_json"),
        J.canonical_json(_field("genres"), "[]").alias("genres_json"),
        J.canonical_json(_field("stores"), "[]").alias("stores_json"),
        J.canonical_json(_field("esrb_rating")).alias("esrb_rating_json"),
        as_text("background_image").alias("background_image_url"),
        *keep,
    )


# -- validation ---------------------------------------------------------------------------

#: Failures of a load, in the order they are reported.
EMPTY_FETCH = "empty_fetch"
CORRUPT_PAGE = "corrupt_page"
BAD_RECORD = "bad_record"
DUPLICATE_KEY = "duplicate_key"


def repeated_ids(records: DataFrame, load: tuple[str, ...] = DATE_LOAD) -> DataFrame:
    """The game ids found on several records of one load."""
    found = records.where(F.col("game_id").isNotNull()).groupBy(*load, "game_id").agg(F.count("*").alias("_n"))
    return found.where(F.col("_n") > 1).drop("_n")


def ingest_rejects(
    pages: DataFrame, reached: DataFrame, records: DataFrame, repeated: DataFrame, load: tuple[str, ...] = DATE_LOAD
) -> DataFrame:
    """Every reason a load is refused, one row per problem.

    ``corrupt_page`` per reached corrupt page; ``missing_id`` per reached
    record whose id is no integer; ``bad_released`` per record whose released
    is not null, empty or ISO; ``duplicate_id`` once per repeated id (see
    :func:`repeated_ids`); ``empty_fetch`` per load without records.
    """
    columns = [*PAGE, "game_id"]

    def problems(rows: DataFrame, problem: str) -> DataFrame:
        """Rows of the common shape; what a problem has no place for is null."""
        return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(_PLACE[c]).alias(c) for c in columns), F.lit(problem).alias("problem"))

    # One pass over the records: a record can have both problems.
    bad = F.array(F.when(F.col("game_id").isNull(), "missing_id"), F.when(~F.col("released_ok"), "bad_released"))
    bad_records = records.select(*columns, F.explode(F.array_compact(bad)).alias("problem"))
    seen = reached.where(F.col("result_count") > 0).select(*load).distinct()
    return (
        problems(reached.where(F.col("is_corrupt")), "corrupt_page")
        .unionByName(bad_records)
        .unionByName(problems(repeated, "duplicate_id"))
        .unionByName(problems(pages.select(*load).distinct().join(seen, list(load), "left_anti"), "empty_fetch"))
    )


_PLACE = {"snapshot_date": "date", "shard_id": "bigint", "segment": "string", "page_number": "int", "game_id": "bigint"}


def load_outcomes(
    pages: DataFrame, reached: DataFrame, records: DataFrame, repeated: DataFrame, load: tuple[str, ...] = DATE_LOAD
) -> DataFrame:
    """Per load: its first failure (or null), its fetch counts and how many ids repeat.

    ``failure`` is ``empty_fetch`` without records, else ``corrupt_page``, else
    ``bad_record`` when ``records`` has a ``rejected`` one, else ``duplicate_key``
    when a game id repeats.  Counts are those of :func:`fetch_stats`.
    """
    corrupt = reached.groupBy(*load).agg(F.bool_or("is_corrupt").alias("_corrupt"))
    rejected = records.groupBy(*load).agg(F.bool_or("rejected").alias("_rejected"))
    duplicates = repeated.groupBy(*load).agg(F.count("*").alias("duplicate_ids"))
    joined = fetch_stats(pages, reached, load)
    for side in (corrupt, rejected, duplicates):
        joined = joined.join(side, list(load), "left")
    failure = (
        F.when(F.col("records") == 0, F.lit(EMPTY_FETCH))
        .when(F.col("_corrupt"), F.lit(CORRUPT_PAGE))
        .when(F.col("_rejected"), F.lit(BAD_RECORD))
        .when(F.col("duplicate_ids") > 0, F.lit(DUPLICATE_KEY))
    )
    return joined.select(*load, failure.alias("failure"), "pages_fetched", "segments_fetched", "records", "duplicate_ids")
