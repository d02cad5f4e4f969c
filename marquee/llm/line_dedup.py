"""Removing lines that nearly repeat another line anywhere in the corpus.

Lines are compared by their 8-byte shingles: MinHash signatures in bands find candidates,
the exact Jaccard similarity of the shingle sets decides, and connected components of the
links keep their first line. Signatures and lookups are made where the texts lie; only hashes
and candidate lines are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import near
from marquee.llm.staging import join_small, stage, text_slices

SIMILARITY = 0.8
SHINGLE_BYTES = 8
#: A pair at similarity 0.8 shares one of 9 bands of 4 values with probability 0.991, at 0.85 with 0.999.
BANDS, BAND_VALUES = 9, 4
#: Characters of paired lines that a worker compares at once.
PAIR_CHARS = 1_000_000

_FACTORS = np.random.default_rng(11).integers(1 << 20, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32) | np.uint32(1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_shingles(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one exact number."""
    pairs = data.astype(np.uint64)
    for step in (1, 2, 4):
        pairs = pairs[:-step] << np.uint64(8 * step) | pairs[step:]
    return pairs


def _band_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys of texts that lie one after another, each of at least eight bytes."""
    base = byte_shingles(np.concatenate([data, np.zeros(SHINGLE_BYTES - 1, np.uint8)]))
    base = ((base ^ base >> np.uint64(29)) * _SPREAD >> np.uint64(32)).astype(np.uint32)
    # Runs that reach into the next text count for none.
    ends = np.append(starts[1:], len(data))
    for k in range(1, SHINGLE_BYTES):
        base[ends - k] = base[starts]
    keys = np.zeros((len(starts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    buffer = np.empty_like(base)
    for k, factor in enumerate(_FACTORS):
        np.multiply(base, factor, out=buffer)
        column = keys[:, k // BAND_VALUES]
        column += np.minimum.reduceat(buffer, starts)
        column *= _SPREAD
        column ^= column >> np.uint64(31)
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line with visible text: where it is, its hash, and the bands of lines of eight bytes or more."""
    for batch in text_slices(batches, 1_000_000):
        docs, numbers, ids, lines, long = [], [], [], [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            for number, line in enumerate(text.encode().split(b"\n")):
                if line.strip():
                    if len(line) >= SHINGLE_BYTES:
                        long.append(len(ids))
                        lines.append(line)
                    docs.append(doc)
                    numbers.append(number)
                    ids.append(hashlib.blake2b(line, digest_size=8).digest())
        lists = np.zeros(len(ids), np.int64)
        keys = np.zeros(0, np.int64)
        if lines:
            sizes = np.array([len(x) for x in lines])
            keys = _band_keys(np.frombuffer(b"".join(lines), np.uint8), np.cumsum(sizes) - sizes).ravel()
            lists[long] = BANDS
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(docs, pa.int64()),
                pa.array(numbers, pa.int32()),
                pa.array(np.frombuffer(b"".join(ids), np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lists)), pa.int32()), pa.array(keys)),
            ],
            names=["doc_id", "line", "text_id", "bands"],
        )


def similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of each two lines; 0 where neither has a shingle."""
    numbers, texts = pd.factorize(np.concatenate([left, right]))
    lines = [t.encode() for t in texts]
    sizes = np.array([len(x) for x in lines])
    runs = np.maximum(sizes - SHINGLE_BYTES + 1, 0)
    places = _spans(np.cumsum(sizes) - sizes, runs)
    data = np.frombuffer(b"".join(lines) + bytes(SHINGLE_BYTES - 1), np.uint8)
    codes, _ = pd.factorize(byte_shingles(data)[places])
    # A set's members carry its number in the high half.
    members = np.sort(np.repeat(np.arange(len(lines)), runs) << 32 | codes)
    members = members[np.diff(members, prepend=-1) != 0]
    counts = np.bincount(members >> 32, minlength=len(lines))
    # Both sets of a pair side by side, under the pair's number: what is there twice is shared.
    sets = np.stack([numbers[: len(left)], numbers[len(left) :]], axis=1).ravel()
    pair = np.repeat(np.arange(len(sets)) // 2, counts[sets])
    held = np.sort(pair << 32 | members[_spans(np.cumsum(counts) - counts, counts, sets)] & 0xFFFFFFFF)
    shared = np.bincount(held[1:][held[1:] == held[:-1]] >> 32, minlength=len(left))
    return shared / np.maximum(counts[sets].reshape(-1, 2).sum(axis=1) - shared, 1)


def _spans(starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """All positions of the chosen spans, one span after another."""
    starts, lengths = starts[chosen], lengths[chosen]
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _shingle_set(line: str) -> np.ndarray:
    return np.unique(byte_shingles(np.frombuffer(line.encode(), np.uint8)))


def _similar(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact similarity of each pair of lines, for about ``PAIR_CHARS`` characters at once."""
    for part in parts:
        ends = (part["left"].str.len() + part["right"].str.len()).cumsum()
        for _, some in part.groupby(ends // PAIR_CHARS):
            found = similarities(some["left"].to_numpy(object), some["right"].to_numpy(object))
            yield some[["a", "b"]].assign(similarity=found)


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove from ``documents`` (``doc_id``, ``text``): one row per document that has any.

    ``removed`` lists them by position (from 0) with the place of the line kept instead:
    ``kept_doc_id`` and ``kept_line``, the first of its component by doc_id, then position. Lines without
    visible characters are never removed; lines under eight bytes only equal their exact copies.
    Rows without a doc_id are not compared; rows with one doc_id are taken as one document.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    signed = stage(texts.mapInArrow(_sign, "doc_id long, line int, text_id long, bands array<long>"), "lines")
    first = signed.groupBy("text_id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"))
    first = stage(first, "distinct-lines")
    crowds = near.crowds(signed)
    pairs = stage(near.first_pairs(crowds), "line-pairs")

    asked = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct().join(first, "text_id")
    wanted = asked.groupBy("first.doc_id").agg(F.collect_set(F.struct("first.line", "text_id")).alias("wanted"))
    held = join_small(texts, stage(wanted, "wanted-lines"), "doc_id", "inner")
    held = held.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
    held = stage(held.select("at.text_id", F.get("lines", F.col("at.line")).alias("text")).where("text is not null"), "candidate-lines")
    met = pairs.join(held.select(F.col("text_id").alias("a"), F.col("text").alias("left")), "a")
    met = met.join(held.select(F.col("text_id").alias("b"), F.col("text").alias("right")), "b")
    links = met.mapInPandas(_similar, "a long, b long, similarity double").where(F.col("similarity") >= similarity)
    linked = near.classes(crowds, links, held, _shingle_set, similarity)

    # Only linked lines need their class's first line; all others keep their own first copy.
    members = linked.join(first.select("text_id", "first"), "text_id")
    moved = linked.join(members.groupBy("class_id").agg(F.min("first").alias("class_first")), "class_id")
    kept = first.join(moved.select("text_id", "class_first"), "text_id", "left").where("copies > 1 or class_first is not null")
    kept = kept.select("text_id", F.coalesce("class_first", "first").alias("kept"))
    gone = signed.select("text_id", F.struct("doc_id", "line").alias("at")).join(kept, "text_id").where("at <> kept")
    entry = F.struct("at.line", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))
    return gone.groupBy("at.doc_id").agg(F.array_sort(F.collect_set(entry)).alias("removed"))


def drop_repeated_lines(documents: DataFrame, report: str | None = None) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds; all other columns and rows stay.

    A document that loses every line keeps its row with an empty text. With ``report``, that column
    (replacing one of the same name) lists what was removed.
    """
    removed = stage(repeated_lines(documents), "removed-lines")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = join_small(rows, removed, "doc_id", "left")
    lines = F.split("row.text", "\n")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.transform(F.array_except(places, F.col("removed.line")), lambda i: F.get(F.col("lines"), i))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    rows = rows.withColumn("lines", lines).withColumn("text", text)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != report]
    if report:
        columns.append(F.coalesce("removed", F.array().cast(removed.schema["removed"].dataType)).alias(report))
    return rows.select(*columns)
