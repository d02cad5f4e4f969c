"""What the whole snapshot history says about titles, release dates, names and loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lead windows of announcements in days; they overlap.
LEADS = (("Next 30 days", 1, 30), ("Next 90 days", 1, 90), ("Days 91-365 ahead", 91, 365))

#: Where each dimension's members lie in a snapshot row: column, and the key that holds the member, if any.
DIMENSIONS = {
    "platform": ("platforms_json", "platform"),
    "genre": ("genres_json", None),
    "store": ("stores_json", "store"),
}


def title_versions(history: DataFrame) -> DataFrame:
    """Each title's name, slug, release date and tba flag with the dates they held.

    A version is a run of successive appearances with equal values; null equals null, and a
    null ``tba`` is false. ``valid_to`` is the day before the next version, null for the last.
    Copies of a row count once. One shuffle, by title.
    """
    by_date = Window.partitionBy("game_id").orderBy("snapshot_date")
    values = F.struct("name", "slug", "released", F.coalesce("tba", F.lit(False)).alias("tba"))
    rows = history.select("game_id", "snapshot_date", values.alias("held"))
    rows = rows.withColumn("before", F.lag(F.struct("snapshot_date", "held")).over(by_date))
    starts = F.col("before").isNull() | ~F.col("before.held").eqNullSafe(F.col("held"))
    appears = F.col("before").isNull() | (F.col("before.snapshot_date") != F.col("snapshot_date"))
    rows = rows.select("game_id", "snapshot_date", "held", starts.cast("long").alias("starts"), appears.alias("appears"))
    versions = (
        rows.withColumn("version", F.sum("starts").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("game_id", "version")
        .agg(F.first("held").alias("held"), F.min("snapshot_date").alias("valid_from"), F.count_if("appears").alias("appearances"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("game_id").orderBy("version"))
    return versions.select("game_id", "version", "held.*", "valid_from", F.date_sub(following, 1).alias("valid_to"), "appearances")


def release_date_reliability(history: DataFrame) -> DataFrame:
    """How well announced release dates held, by how many days ahead they were announced.

    A title counts once it is out: its newest row has a release date that is not later than the
    row. Each earlier row with a later release date is an announcement, and its delay is the
    actual date less the announced one. Always one row per window.
    """
    whole = Window.partitionBy("game_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest = F.last(F.struct("snapshot_date", "released")).over(whole)
    rows = history.select("game_id", "snapshot_date", "released").withColumn("newest", newest)
    announced = rows.where("newest.released <= newest.snapshot_date and released > snapshot_date").select(
        "game_id",
        F.date_diff("released", "snapshot_date").alias("lead"),
        F.date_diff("newest.released", "released").alias("delay"),
    )
    names = F.array(*(F.when(F.col("lead").between(low, high), F.lit(name)) for name, low, high in LEADS))
    found = (
        announced.select("game_id", "delay", F.explode(F.array_compact(names)).alias("release_window"))
        .groupBy("release_window")
        .agg(
            F.count("*").alias("announcements"),
            F.count_distinct("game_id").alias("titles"),
            F.count_if(F.col("delay") == 0).alias("held"),
            F.count_if(F.col("delay") > 0).alias("later"),
            F.count_if(F.col("delay") < 0).alias("earlier"),
            F.avg("delay").alias("mean_delay"),
            F.median("delay").alias("median_delay"),
        )
    )
    windows = history.sparkSession.createDataFrame([(name,) for name, _, _ in LEADS], "release_window string")
    counts = ["announcements", "titles", "held", "later", "earlier"]
    return windows.join(found, "release_window", "left").fillna(0, counts)


def missing_titles(history: DataFrame) -> DataFrame:
    """Every gap in a title's appearances: since when, for how many snapshots, and whether it came back.

    Only dates that have rows count as snapshots, and dates before a title's first row are no gap.
    ``name`` and ``released`` are the title's last before the gap. ``aged_out`` tells that the
    release then lay more than a year back, where snapshots no longer reach. One shuffle, by title.
    """
    # One entry per calendar day.
    days = [row[0] for row in history.select("snapshot_date").distinct().sort("snapshot_date").collect()]
    loaded = F.array(*map(F.lit, days)).cast("array<date>")
    by_date = Window.partitionBy("game_id").orderBy("snapshot_date")
    rows = history.select(
        "game_id", "name", "released", F.col("snapshot_date").alias("last_seen"), F.lead("snapshot_date").over(by_date).alias("returned")
    )
    place = lambda date: F.array_position(loaded, date)
    missed = F.coalesce(place(F.col("returned")), F.lit(len(days) + 1)) - place(F.col("last_seen")) - 1
    gaps = rows.withColumn("snapshots_missed", missed.cast("bigint")).where(F.col("snapshots_missed") > 0)
    gaps = gaps.withColumn("missing_from", F.get(loaded, place(F.col("last_seen")).cast("int")))
    aged_out = F.date_diff("missing_from", "released") > 365
    return gaps.select(
        "game_id", "missing_from", "last_seen", "name", "released", "returned", "snapshots_missed",
        F.coalesce(aged_out, F.lit(False)).alias("aged_out"),
    )


def _members(dimension: str, column: str, key: str | None) -> Column:
    """The dimension, id and name of every member that a JSON column lists."""
    member = "struct<id:string,name:string>"
    listed = F.from_json(column, f"array<struct<{key}:{member}>>" if key else f"array<{member}>")

    def named(element: Column) -> Column:
        found = element[key] if key else element
        return F.struct(
            F.lit(dimension).alias("dimension"),
            found["id"].try_cast("long").alias("member_id"),
            F.nullif(found["name"], F.lit("")).alias("name"),
        )

    return F.coalesce(F.transform(listed, named), F.array())


def catalog_dimensions(history: DataFrame) -> DataFrame:
    """Platforms, genres and stores over the whole history: one current name per id.

    ``names`` counts the names an id ever had. Its current one is borne by most titles on the
    latest date that names it, ties to the smallest. Members without an id are dropped and
    empty names are none. Listings are first reduced per title, so an id that most
    titles list is spread over all tasks.
    """
    members = [_members(dimension, column, key) for dimension, (column, key) in DIMENSIONS.items()]
    listings = history.select("game_id", "snapshot_date", F.inline(F.concat(*members))).where("member_id is not null")
    by_title = listings.groupBy("dimension", "member_id", "name", "game_id").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")
    )
    # Titles that bore the name until its last date, for each such date.
    by_end = by_title.groupBy("dimension", "member_id", "name", "last_seen").agg(
        F.count("*").alias("titles"), F.min("first_seen").alias("first_seen")
    )
    newest_first = F.struct((-F.unix_date("last_seen")).alias("day"), (-F.col("titles")).alias("titles"), "name")
    named = by_end.groupBy("dimension", "member_id").agg(
        F.min(F.when(F.col("name").isNotNull(), newest_first))["name"].alias("name"),
        F.count_distinct("name").alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    titles = by_title.groupBy("dimension", "member_id").agg(F.count_distinct("game_id").alias("titles"))
    return named.join(titles, ["dimension", "member_id"])


def load_audit(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each calendar day's snapshot rows against the load runs of the ledger, to find days to reload.

    ``finding`` is the first that holds: ``missing`` (no rows), ``unknown_run`` (rows of a run that
    the ledger lacks), ``other_run`` (rows that the day's last successful run did not write),
    ``row_count`` (not as many rows as that run reported), else ``ok``.
    """
    state = F.max_by(F.struct("snapshot_date", "status", "started_at", "rows_loaded"), "log_id")
    runs = ledger.groupBy("run_id").agg(state.alias("state")).select("run_id", "state.*")
    success = F.when(F.col("status") == "succeeded", F.struct("started_at", "run_id", "rows_loaded"))
    by_day = runs.groupBy("snapshot_date").agg(
        F.count("*").alias("runs"), F.count_if(F.col("status") == "failed").alias("failed_runs"), F.max(success).alias("success")
    )
    written = history.groupBy("snapshot_date", "run_id").agg(F.count("*").alias("rows"))
    written = written.join(runs.select("run_id", F.lit(True).alias("known")), "run_id", "left")
    written = written.groupBy("snapshot_date").agg(
        F.sum("rows").alias("table_rows"),
        F.count_if(F.col("known").isNull()).alias("unknown"),
        F.min("run_id").alias("least_run"),
        F.max("run_id").alias("greatest_run"),
    )
    seen = by_day.select("snapshot_date").union(written.select("snapshot_date"))
    days = seen.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")).where("first is not null")
    days = days.select(F.explode(F.sequence("first", "last")).alias("snapshot_date"))
    joined = days.join(by_day, "snapshot_date", "left").join(written, "snapshot_date", "left").fillna(
        0, ["runs", "failed_runs", "table_rows"]
    )
    last = F.col("success.run_id")
    finding = (
        F.when(F.col("table_rows") == 0, "missing")
        .when(F.col("unknown") > 0, "unknown_run")
        .when(last.isNull() | (F.col("least_run") != last) | (F.col("greatest_run") != last), "other_run")
        .when(~F.col("table_rows").eqNullSafe(F.col("success.rows_loaded")), "row_count")
        .otherwise("ok")
    )
    return joined.select(
        "snapshot_date", "runs", "failed_runs", last.alias("last_success"),
        F.col("success.rows_loaded").alias("reported_rows"), "table_rows", finding.alias("finding"),
    )
