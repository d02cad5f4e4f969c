"""Mixing sources to target weights, shard by shard, without a global shuffle of texts.

Every source is cut into blocks by a hash of its document ids, and blocks are drawn until
their words reach the source's target. A splitting tree then deals the drawn blocks out:
its root holds the block quota of every source, each node gives half of its shards an
exact multivariate-hypergeometric share of what it holds, and each leaf is one output
shard. Any worker can walk from the root to its own leaf with seeds of its own, so shards
have the mix of one big shuffle although none takes place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import join_small, stage

BLOCKS = 1024
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_REPEATS) -> dict:
    """Share the sum of all sizes by weight, none above ``most`` times its size.

    What a source cannot take is shared again among the rest by weight.
    """
    found: dict[str | None, float] = {}
    left, total = dict(sizes), float(sum(sizes.values()))
    while left:
        share = total / sum(weights[s] for s in left)
        full = [s for s in left if share * weights[s] > most * sizes[s]]
        if not full:
            return found | {s: share * weights[s] for s in left}
        for s in full:
            found[s] = float(most * left.pop(s))
            total -= found[s]
    return found


def cycle_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Weights dealt out in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def shard_quota(quotas: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of every source in one shard, by walking the splitting tree."""
    first, held, low, high = np.zeros_like(quotas), quotas.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        take = int(held.sum()) * (middle - low) // (high - low)
        left = random.multivariate_hypergeometric(held, take, method="marginals") if take else np.zeros_like(held)
        if shard < middle:
            held, high = left, middle
        else:
            first, held, low = first + left, held - left, middle
    return first, held


def _draw_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw blocks of one source, in a random order, until their words come nearest its target."""
    rows = rows.sort_values(["turn", "block"])
    passes, rest = divmod(rows["target"].iloc[0], max(1, rows["words"].sum()))
    times = np.full(len(rows), int(passes), np.int64)
    for i, words in enumerate(rows["words"]):
        if 0 < words <= rest:
            times[i] += 1
            rest -= words
    drawn = rows.loc[rows.index.repeat(times), ["source", "block"]].reset_index(drop=True)
    order = np.random.default_rng([len(drawn), int(rows["words"].sum())]).permutation(len(drawn))
    return drawn.assign(draw=order)


def assign_shards(
    documents: DataFrame, shards: int = 64, cycle: tuple[float, ...] = (5, 2, 1), blocks: int = BLOCKS, seed: int = 7
) -> DataFrame:
    """Decide which output shards take each document, and how often.

    ``documents`` has ``doc_id``, ``text`` and ``source``; a null source is a source. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (both its source's, in words)
    and ``shards``: one entry per time that the mix takes the document, at most three. Texts
    without words may be taken with their block and add nothing. Rows with one id stay together; other
    columns are ignored; no rows give none. The same rows give the same mix however they lie.

    The driver holds one row per source; a source has at most ``blocks`` blocks however many
    documents it has.
    """
    spark = documents.sparkSession
    # A key without nulls, so that joins keep the null source.
    source = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        source.alias("source"),
        word_count(F.col("text").cast("string")).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), F.lit(blocks)).alias("block"),
    )
    rows = stage(rows, "sizes")
    by_block = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sizes = {None if r["source"]["none"] else r["source"]["name"]: r["words"] for r in by_block.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    wanted = targets(sizes, cycle_weights(list(sizes), cycle))
    plan = spark.createDataFrame(
        [((s is None, s or ""), sizes[s], wanted[s]) for s in sizes],
        "source struct<none boolean, name string>, source_size long, target double",
    )
    turn = F.xxhash64(F.lit(seed + 1), "source.name", "block")
    drawn = stage(
        by_block.join(F.broadcast(plan), "source")
        .select(F.to_json("source").alias("source"), "block", "words", "target", turn.alias("turn"))
        .groupBy("source")
        .applyInPandas(_draw_blocks, "source string, block long, draw long"),
        "draws",
    )
    quotas = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    names = sorted(quotas)
    held = np.array([quotas[s] for s in names], np.int64)

    def leaves(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, count = shard_quota(held, shards, int(shard), seed)
                yield pd.DataFrame({"shard": shard, "source": names, "first": first, "end": first + count}).query("end > first")

    spans = spark.range(shards).mapInPandas(leaves, "shard int, source string, first long, end long")
    spans = spans.select("shard", "source", F.explode(F.sequence("first", F.col("end") - 1)).alias("draw"))
    taken = drawn.join(spans, ["source", "draw"]).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    taken = taken.select(F.struct("source", "block").alias("at"), "shards")
    rows = rows.join(F.broadcast(plan), "source").withColumn("at", F.struct(F.to_json("source").alias("source"), "block"))
    return join_small(rows, stage(taken, "shards"), "at", "left").select(
        "doc_id",
        F.when(~F.col("source.none"), F.col("source.name")).alias("source"),
        "size",
        "source_size",
        "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )


def mix(documents: DataFrame, shards: int = 64, seed: int = 7) -> DataFrame:
    """The mixed rows of ``documents``: each as often as the mix takes it, shard after shard in random order.

    All columns stay as they are. A document id that repeats takes the shards of its first row.
    """
    dealt = assign_shards(documents, shards, seed=seed).groupBy("doc_id").agg(F.max("shards").alias("shards"))
    dealt = stage(dealt.where(F.size("shards") > 0).select(F.coalesce("doc_id", F.lit(-1)).alias("mix_id"), "shards"), "mix")
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("mix_id"), F.struct("*").alias("row"))
    placed = join_small(rows, dealt, "mix_id", "inner").select("row", "mix_id", F.posexplode("shards").alias("copy", "shard"))
    ordered = placed.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "mix_id", "copy"))
    return ordered.select("row.*")
