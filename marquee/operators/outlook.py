"""What the newest snapshot says about the release calendar ahead: months, duplicates, clashes."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import json as J
from marquee.session import shared_dir
from marquee.sources.pages import UNKNOWN_TITLE

#: Days by which the releases of two rivals may lie apart, and how far ahead clashes are reported.
RIVAL_DAYS, HORIZON_DAYS = 7, 90


def release_outlook(latest: DataFrame) -> DataFrame:
    """Titles, ratings and interest per release month: in all, and by platform, genre and store.

    ``latest`` holds one date's snapshot rows. A dated title counts once under ``all`` and once
    under each distinct, non-empty name that it lists; undated titles are left out. All four
    dimensions come from one scan and one grouped pass, pre-aggregated before its shuffle.
    """
    named = {"platform": J.platform_names("platforms_json"), "genre": J.genre_names("genres_json"), "store": J.store_names("stores_json")}
    member = lambda dimension: lambda name: F.struct(F.lit(dimension).alias("dimension"), name.alias("member"))
    members = [F.array(member("all")(F.lit("all")))]
    members += [F.coalesce(F.transform(names, member(dimension)), F.array()) for dimension, names in named.items()]
    rated = F.when(F.col("rating") > 0, F.col("rating"))
    rows = latest.where(F.col("released").isNotNull()).select(
        F.trunc("released", "month").alias("release_month"), rated.alias("rated"), "added", F.inline(F.concat(*members))
    )
    return rows.groupBy("release_month", "dimension", "member").agg(
        F.count("*").alias("titles"),
        F.count("rated").alias("rated_titles"),
        F.avg("rated").alias("avg_rating"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("added"),
    )


def name_key(name: str | None) -> str | None:
    """A name without what spellings differ in: compatible forms, case, and all but letters, marks and numbers."""
    if name is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKC", name).lower() if unicodedata.category(c)[0] in "LMN")


@F.pandas_udf(T.StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def _most_added() -> Column:
    """Sorts first for the greatest ``added``, null last, ties to the smallest id."""
    return F.struct(F.col("added").isNull().alias("unknown"), (-F.col("added").cast("bigint")).alias("less"), F.col("game_id").alias("game_id"))


def duplicate_titles(latest: DataFrame) -> DataFrame:
    """Entries of ``latest`` that are one title under several ids, with the id to keep.

    Entries are one title when their :func:`name_key` and release date are equal (no date
    equals no date). Names without a key and the placeholder for missing names identify no title.
    """
    entries = latest.select("game_id", "name", "released", "added", _name_keys("name").alias("key"))
    entries = entries.where(F.col("key").isNotNull() & ~F.col("key").isin("", name_key(UNKNOWN_TITLE)))
    titles = entries.groupBy("key", "released").agg(F.count("*").alias("entries"), F.min(_most_added()).alias("kept"))
    titles = titles.where(F.col("entries") > 1).alias("t")
    same = (F.col("e.key") == F.col("t.key")) & F.col("e.released").eqNullSafe(F.col("t.released"))
    return entries.alias("e").join(titles, same).select("e.game_id", "e.name", "e.released", "entries", F.col("kept.game_id").alias("kept_id"))


#: Rivals that one group compares at most, about, and asked kinds compared with them at once.
GROUP_ROWS, CHUNK = 100_000, 128


def _members(texts: pd.Series, names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct list of names, as a place in a table of lists that marks the known ``names``."""
    codes, distinct = pd.factorize(texts)
    marks = np.zeros((len(distinct), len(names)), np.float32)
    for row, text in enumerate(distinct):
        marks[row, [names[name] for name in json.loads(text) if name in names]] = 1
    return codes, marks


def _meet(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Count the titles that rival each asked kind among ``others``, and find the two most awaited."""
    others = others.sort_values(["unknown", "less", "game_id"], ignore_index=True)
    asked = asked.sort_values("platforms", ignore_index=True)
    sides = []
    for column in ("platforms", "genres"):
        names = {name: i for i, name in enumerate(sorted({n for text in asked[column].unique() for n in json.loads(text)}))}
        sides.append((*_members(asked[column], names), *_members(others[column], names)))
    (own_p, asked_p, of_p, marks_p), (own_g, asked_g, of_g, marks_g) = sides
    # Titles are added up per list of genres, so rows are gathered by it.
    by_genres = np.argsort(of_g, kind="stable")
    starts = np.searchsorted(of_g[by_genres], np.arange(len(marks_g)))
    titles, platforms_of = others["titles"].to_numpy(np.float64)[by_genres], of_p[by_genres]
    found = []
    for at in range(0, len(asked), CHUNK):
        lists, own = np.unique(own_p[at : at + CHUNK], return_inverse=True)
        shared_p = asked_p[lists] @ marks_p.T > 0
        shared_g = asked_g[own_g[at : at + CHUNK]] @ marks_g.T > 0
        per_genres = np.add.reduceat(shared_p[:, platforms_of] * titles, starts, axis=1)
        counts = (per_genres[own] * shared_g).sum(axis=1).astype(np.int64)
        # Most kinds have two rivals among the most awaited titles; the others look further.
        left, reach = np.arange(len(own)), 256
        while len(left):
            hits = shared_p[own[left]][:, of_p[:reach]] & shared_g[left][:, of_g[:reach]]
            done = (hits.sum(axis=1) >= 2) | (reach >= len(others))
            rows, places = np.nonzero(hits[done])
            nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
            rows, places, nth = rows[nth < 2], places[nth < 2], nth[nth < 2]
            kinds = left[done][rows]
            best = others.loc[places, ["unknown", "less", "game_id"]].reset_index(drop=True)
            best["titles"] = np.where(nth == 0, counts[kinds], 0)
            found.append(pd.concat([asked.loc[at + kinds, ["released", "platforms", "genres"]].reset_index(drop=True), best], axis=1))
            left, reach = left[~done], reach * 4
    return pd.concat(found)


def release_clashes(latest: DataFrame, rival_days: int = RIVAL_DAYS, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """How many rivals each title due within ``horizon_days`` has, and the most awaited one.

    Rivals are due at most ``rival_days`` apart and share a platform and a genre; they may be due
    beyond the horizon. Titles are first reduced to kinds: those of one day with the same platforms
    and genres. The kinds of a day meet those of the days around it in one group, or in several
    when they are many, and only their counts and most awaited titles leave it.
    """
    names = lambda found: F.to_json(F.coalesce(found, F.array().cast("array<string>")))
    due = latest.where(F.col("released") > F.col("snapshot_date")).select(
        "game_id",
        "name",
        "released",
        F.date_diff("released", "snapshot_date").alias("days"),
        names(J.platform_names("platforms_json")).alias("platforms"),
        names(J.genre_names("genres_json")).alias("genres"),
        F.col("added").isNull().alias("unknown"),
        F.coalesce(-F.col("added").cast("bigint"), F.lit(0)).alias("less"),
    )
    kind, interest = ["released", "platforms", "genres"], ["unknown", "less", "game_id"]
    rivalling = due.where((F.col("days") <= horizon_days + rival_days) & (F.col("platforms") != "[]") & (F.col("genres") != "[]"))
    # A title's strongest rival is one of the two most awaited titles of some kind.
    place = F.row_number().over(Window.partitionBy(*kind).orderBy(*interest))
    leaders = rivalling.select(*kind, "days", *interest, place.alias("place")).where(F.col("place") <= 2)
    sizes = rivalling.groupBy(*kind).agg(F.count("*").alias("titles"))
    shared_dir(latest.sparkSession)
    leaders = leaders.join(sizes, kind).withColumn("titles", F.when(F.col("place") == 1, F.col("titles")).otherwise(0)).checkpoint()

    busiest = leaders.groupBy("released").count().agg(F.max("count")).first()[0] or 0
    parts = 1 + busiest * (2 * rival_days + 1) // GROUP_ROWS
    asked = leaders.where((F.col("place") == 1) & (F.col("days") <= horizon_days)).select(
        F.col("released").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), *kind
    )
    near = F.explode(F.sequence(F.date_sub("released", rival_days), F.date_add("released", rival_days))).alias("day")
    others = leaders.select(near, F.pmod(F.hash("platforms", "genres"), F.lit(parts)).alias("part"), "platforms", "genres", *interest, "titles")

    def meet(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _meet(asked, others) if len(asked) and len(others) else pd.DataFrame(columns=[*kind, *interest, "titles"])

    schema = "released date, platforms string, genres string, unknown boolean, less long, game_id long, titles long"
    met = asked.groupBy("day", "part").cogroup(others.groupBy("day", "part")).applyInPandas(meet, schema)
    best = F.slice(F.sort_array(F.collect_list(F.struct(*interest))), 1, 2)
    found = met.groupBy(*kind).agg(F.sum("titles").alias("titles"), best["game_id"].alias("best"))
    # A title is among those that share its platforms and genres; it is no rival of itself.
    strongest = F.when(F.get("best", F.lit(0)) == F.col("game_id"), F.get("best", F.lit(1))).otherwise(F.get("best", F.lit(0)))
    return due.where(F.col("days") <= horizon_days).join(found, kind, "left").select(
        "game_id",
        "name",
        "released",
        F.coalesce(F.col("titles") - 1, F.lit(0)).cast("bigint").alias("rivals"),
        strongest.alias("strongest_rival"),
    )
