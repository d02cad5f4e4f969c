"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle of a text sends arrivals to random slots of its signature at a rate equal to
its weight (1 plus the logarithm of its count), and a slot keeps the shingle that came first.
Two signatures agree in a slot with the probability Jaccard of their weighted shingles. A
shingle stops as soon as its next arrival is later than the last slot was filled, so long
texts cost little more than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import near
from marquee.llm.fingerprints import add_sketch
from marquee.llm.staging import join_small, stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares one of 20 bands of 5 slots with probability 0.9996.
BANDS, BAND_SLOTS = 20, 5
SLOTS = BANDS * BAND_SLOTS
#: Words handled at once by a worker.
_WORDS_AT_ONCE = 1_000_000

#: A sketch of this size is the whole set of shingles.
ALL = 2**31 - 1

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input (the finalizer of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    found = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        found = mixed(found + _GOLDEN) + words[k : k + runs]
    return mixed(found)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], slots: int = SLOTS) -> np.ndarray:
    """Signatures of texts given as distinct shingle hashes and their weights; all zero for an empty text."""
    sizes = [len(hashes) for hashes, _ in texts]
    text = np.repeat(np.arange(len(texts)), sizes)
    shingle = np.concatenate([h for h, _ in texts]) if texts else np.zeros(0, np.uint64)
    weight = np.concatenate([w for _, w in texts]) if texts else np.zeros(0)
    first = np.full(len(texts) * slots, np.inf)
    kept = np.zeros(len(texts) * slots, np.uint64)
    time, state = np.zeros(len(shingle)), shingle.copy()
    while len(shingle):
        state = state + _GOLDEN
        random = mixed(state)
        time = time - np.log1p((random >> np.uint64(11)) * -(2.0**-53)) / weight
        slot = text * slots + (mixed(random ^ _GOLDEN) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        kept[slot[won]] = shingle[won]
        last = first.reshape(-1, slots).max(axis=1)
        on = time < last[text]
        text, shingle, weight, time, state = text[on], shingle[on], weight[on], time[on], state[on]
    return kept.reshape(-1, slots)


def bands(signature: np.ndarray) -> np.ndarray:
    """Band keys of each signature: every band, and every second pair of neighbouring bands.

    A pair of bands agrees by chance far more rarely, so close copies still meet each other
    first where very many texts share one long passage.
    """
    parts = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    keys = np.zeros(parts.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_SLOTS):
        keys = mixed(keys + _GOLDEN) + parts[:, :, k]
    keys = mixed(keys)
    return np.concatenate([keys, mixed(keys[:, ::2] + _GOLDEN * keys[:, 1::2])], axis=1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        ends = np.asarray(lists.offsets).astype(np.int64)
        words = np.asarray(lists.values).view(np.uint64)
        cuts = np.flatnonzero(np.diff(ends[:-1] // _WORDS_AT_ONCE, prepend=-1)).tolist() + [len(lists)]
        for low, high in zip(cuts, cuts[1:]):
            texts = []
            for i in range(low, high):
                found, times = np.unique(shingle_hashes(words[ends[i] : ends[i + 1]]), return_counts=True)
                texts.append((found, 1 + np.log(times)))
            keys = bands(signatures(texts))
            keys = [row if len(found) else row[:0] for row, (found, _) in zip(keys.view(np.int64), texts)]
            some = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), some.column("text_id"), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_id", "bands"],
            )


def near_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-equal ``documents`` (``doc_id``, ``text``): one row each with ``class_id``.

    Two texts are linked if their sets of five-word runs have a Jaccard similarity of at least
    ``similarity``; a class is what links join, and ``class_id`` its lowest doc_id. Equal texts
    are always in one class, so null and empty texts make one. Texts without a link are their
    own class. A repeated doc_id belongs to the class of its lowest text hash; rows without a doc_id
    are left out; other columns are ignored; no rows give none.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    words = texts.select("doc_id", F.xxhash64("text").alias("text_id"), near.hashed_words(F.col("text")).alias("words"))
    signed = stage(words.mapInArrow(_sign, "doc_id long, text_id long, bands array<long>"), "signatures")
    crowds = near.crowds(signed)
    pairs = stage(near.first_pairs(crowds), "pairs")

    # Only one document of each text in question is read again.
    asked = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    holders = signed.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).join(asked, "text_id")
    held = join_small(texts, stage(holders, "holders"), "doc_id", "inner").where(F.xxhash64("text") == F.col("text_id"))
    sets = stage(add_sketch(held, "text", "shingles", ALL).select("text_id", "shingles"), "shingles")
    met = pairs.join(sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("left")), "a")
    met = met.join(sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    links = met.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("sum"))
    links = links.where(F.col("shared") / (F.col("sum") - F.col("shared")) >= similarity)
    linked = near.classes(crowds, links, sets, np.asarray, similarity)

    named = signed.groupBy("doc_id").agg(F.min("text_id").alias("text_id")).join(linked, "text_id", "left")
    named = named.select("doc_id", F.coalesce("class_id", "text_id").alias("of"))
    lowest = named.groupBy("of").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("members"))
    return named.join(lowest, "of").select("doc_id", "class_id", "members")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with only the lowest doc_id of every class; rows without a doc_id stay."""
    extra = near_classes(documents, similarity).where("doc_id <> class_id")
    extra = stage(extra.select(F.col("doc_id").alias("dropped_id")), "dropped")
    rows = documents.select(F.col("doc_id").cast("long").alias("dropped_id"), F.struct("*").alias("row"))
    return join_small(rows, extra, "dropped_id", "left_anti").select("row.*")
