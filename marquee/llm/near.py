"""From sketches to classes of near-equal texts: candidate pairs, then connected components.

Texts are known by a 64-bit hash, so exact copies are one text from the start. (Among n
distinct texts about n * n / 2**65 pairs share a hash by chance: one in ten billion texts.)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import stage

#: Links that a worker joins at once.
LINKS_AT_ONCE = 1_000_000
#: Texts of which a worker tests all pairs at once; two parts of a larger band make twice as many.
CROWD = 256
#: Texts that a shingle may have to be counted pair by pair.
FEW = 16
#: Shingles in one 0/1 matrix.
COLUMNS_AT_ONCE = 4096


def hashed_words(text: Column, separator: str = r"\s+") -> Column:
    """The 64-bit hashes of a text's words; null and blank texts have none."""
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), ""), lambda w: F.xxhash64(w))


def crowds(signed: DataFrame) -> DataFrame:
    """The texts of each band that several share, from ``text_id`` and ``bands``, with two of them to meet first.

    These are the band's lowest text and its ``centre``: among the others, the one whose bands hold
    the most texts. The text that many copies were made from shares more bands than any copy.
    """
    keyed = signed.select("text_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"), F.count("*").alias("held"))
    met = stage(keyed.join(shared.where("low < high").drop("high"), "band").distinct(), "shared-bands")
    weights = met.groupBy("text_id").agg(F.sum("held").alias("weight"))
    others = met.where("text_id <> low").join(weights, "text_id")
    centres = others.groupBy("band").agg(F.max(F.struct("weight", "text_id"))["text_id"].alias("centre"))
    return stage(met.drop("held").join(centres, "band"), "crowds")


def first_pairs(crowds: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of each text with the lowest and the central text of its bands.

    They grow with the rows, never with the square of a group, and join most groups;
    ``classes`` tests what they leave.
    """
    met = crowds.select("text_id", F.explode(F.array("low", "centre")).alias("other")).where("text_id <> other")
    return met.select(F.least("text_id", "other").alias("a"), F.greatest("text_id", "other").alias("b")).distinct()


def links_among(names: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """What joins the texts of which any two have a Jaccard similarity of at least ``similarity``, all pairs tested.

    ``sets`` has the distinct shingles of each text.
    """
    sizes = np.array([len(s) for s in sets])
    codes, found = pd.factorize(np.concatenate(sets))
    times = np.bincount(codes, minlength=len(found))
    text = np.repeat(np.arange(len(sets)), sizes)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    # Shingles of few texts count pair by pair, those of many by products of 0/1 matrices.
    few = (times > 1) & (times <= FEW)
    order = np.flatnonzero(few[codes])
    order = order[np.argsort(codes[order], kind="stable")]
    code, holder = codes[order], text[order]
    for step in range(1, FEW):
        same = np.flatnonzero(code[step:] == code[:-step])
        if not len(same):
            break
        np.add.at(shared, (holder[same], holder[same + step]), 1)
    many = np.flatnonzero(times > FEW)
    place = np.full(len(found), -1)
    place[many] = np.arange(len(many))
    column = place[codes]
    for low in range(0, len(many), COLUMNS_AT_ONCE):
        here = (column >= low) & (column < low + COLUMNS_AT_ONCE)
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, len(many) - low)), np.float32)
        held[text[here], column[here] - low] = 1
        shared += held @ held.T
    a, b = np.nonzero(np.triu(shared, 1))
    both = shared[a, b].astype(np.int64)
    near = both / (sizes[a] + sizes[b] - both) >= similarity
    return hang(names[a[near]], names[b[near]])


def classes(crowds: DataFrame, links: DataFrame, sets: DataFrame, shingles: Callable, similarity: float) -> DataFrame:
    """Classes of the texts that any similar pair within a band joins: ``text_id`` and ``class_id``.

    ``links`` are the similar ones of ``first_pairs``. Where they leave the other texts of a band in
    several classes, all pairs of these are tested too. Workers test about ``CROWD`` texts at once;
    a larger band is dealt in parts, and every two parts meet. ``sets`` has a text's content beside
    its ``text_id``, and ``shingles`` makes the array of its distinct shingles.
    """
    joined = stage(components(links), "first-classes")
    rest = crowds.where("text_id <> low and text_id <> centre").select("band", "text_id")
    rest = rest.join(joined, "text_id", "left").select("band", "text_id", F.coalesce("class_id", "text_id").alias("class_id"))
    parted = rest.groupBy("band").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.count("*").alias("held"), F.bit_xor(F.xxhash64("text_id")).alias("texts")
    )
    # Bands that hold the same texts are tested once.
    parted = parted.where("low < high").groupBy("texts", "held").agg(F.min("band").alias("band"))
    rest = stage(rest.join(parted, "band").select("band", "text_id", "held"), "untested")
    count = rest.count()
    if not count:
        return joined
    parts = F.ceil(F.col("held") / CROWD)
    own = F.pmod(F.xxhash64("text_id"), parts)
    dealt = rest.select("text_id", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"), (parts == 1).alias("whole"))
    group = F.when(F.col("whole"), F.pmod("band", F.lit(-(-count // CROWD)))).otherwise(
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    )
    content = next(c for c in sets.columns if c != "text_id")

    def test(texts: pd.DataFrame) -> pd.DataFrame:
        a, b = links_among(texts["text_id"].to_numpy(), [shingles(x) for x in texts[content]], similarity)
        return pd.DataFrame({"a": a, "b": b})

    met = dealt.select("text_id", group.alias("group")).distinct().join(sets, "text_id")
    more = met.groupBy("group").applyInPandas(test, "a long, b long")
    return components(joined.where("text_id <> class_id").select(F.col("class_id").alias("a"), F.col("text_id").alias("b")).union(more))


def hang(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over a list of links: each text but the lowest of its component, under that lowest one."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    parent = np.arange(len(names))
    while True:
        low, high = np.minimum(parent[left], parent[right]), np.maximum(parent[left], parent[right])
        if (low == high).all():
            below = np.flatnonzero(parent != np.arange(len(names)))
            return names[parent[below]], names[below]
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _hang_parts(at_once: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.num_rows
            if size and (batch is None or size >= at_once):
                a, b = (np.concatenate([np.asarray(x.column(name)) for x in held]) for name in ("a", "b"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in hang(a, b)], names=["a", "b"])
                held, size = [], 0

    return join


def _are_stars(edges: DataFrame) -> bool:
    """Whether every text hangs under one other text that hangs under none."""
    ends = edges.select(F.inline(F.array(*(F.struct(F.col(end).alias("text_id"), F.lit(end == "b").alias("hangs")) for end in "ab"))))
    times = ends.groupBy("text_id").agg(F.count_if("hangs").alias("under"), F.count_if(~F.col("hangs")).alias("over"))
    return times.where((F.col("under") > 1) | (F.col("under") == 1) & (F.col("over") > 0)).isEmpty()


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """The connected components of ``links`` (``a``, ``b``): ``text_id`` and ``class_id``, its lowest text.

    A distributed union-find. Tasks of about ``at_once`` links each join what they hold, without
    a shuffle. Where that leaves a text under several others, every text hangs its higher
    neighbours, then its lower ones, under the lowest text that it knows, and tasks join their
    links again. Rounds grow with the logarithm of the longest chain at most. Each is written to
    the shared folder.
    """
    edges = stage(links.select("a", "b"), "links")
    while True:
        tasks = max(1, -(-edges.count() // at_once))
        edges = stage(edges.coalesce(tasks).mapInArrow(_hang_parts(at_once), "a long, b long"), "joined-links")
        # What one task joined is complete.
        if tasks == 1 or _are_stars(edges):
            return edges.select(F.col("b").alias("text_id"), F.col("a").alias("class_id")).union(
                edges.select("a", F.col("a").alias("class_id")).distinct()
            )
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").distinct()
        lowest = hung.groupBy("b").agg(F.min("a").alias("low"))
        pairs = hung.join(lowest, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a"))
        edges = stage(pairs.where("a < b").select("a", "b").distinct(), "links")
