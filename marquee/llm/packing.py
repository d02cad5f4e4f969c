"""Packing token sequences of fixed capacity with next to no padding.

Harmonic packing gives every length class its own sequences, each holding a fixed
count of pieces, so workers fill them independently. Documents may be cut, so a
piece gets exactly the size ``capacity // count`` of its class and full sequences
leave only the rounding of that division. What remains of all classes together is
less than one sequence each, and is laid out by first fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import join_small, stage, text_slices
from marquee.llm.tokens import encoder

PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary, task int, number long"


def piece_counts(capacity: int) -> list[int]:
    """Pieces per sequence of each class: 1, 2, 3, 4, 6, 8, 12, 16, ... up to ``capacity``."""
    steps = {m << i for i in range(capacity.bit_length()) for m in (1, 3) if m << i <= capacity}
    by_size = {capacity // count: count for count in sorted(steps | {capacity}, reverse=True)}
    return sorted(by_size.values())


def cut_lengths(tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each document greedily into class sizes: lengths of all pieces, and pieces per document."""
    sizes = [capacity // count for count in piece_counts(capacity)]
    taken, rest = [], tokens
    for size in sizes:
        taken.append(rest // size)
        rest = rest % size
    times = np.stack(taken, axis=1)
    return np.repeat(np.tile(sizes, len(tokens)), times.ravel()), times.sum(axis=1)


def _pieces(path: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), dict.fromkeys(piece_counts(capacity), 0)
        for batch in text_slices(batches):
            ids, counts = encoder(path).encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            lengths, pieces = cut_lengths(counts, capacity)
            ends = np.cumsum(lengths)
            firsts = np.repeat(np.cumsum(counts) - counts, pieces)
            numbers = np.empty(len(lengths), np.int64)
            for count in seen:
                same = np.flatnonzero(lengths == capacity // count)
                numbers[same] = seen[count] + np.arange(len(same))
                seen[count] += len(same)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(pieces)), pieces))),
                    pa.array(np.repeat(counts, pieces)),
                    pa.array(ends - lengths - firsts),
                    pa.array(lengths.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    pa.array(np.full(len(lengths), task, np.int32)),
                    pa.array(numbers),
                ],
                names=["doc_id", "doc_tokens", "start", "length", "ids", "task", "number"],
            )

    return cut


def _first_fit(left: list[tuple[int, int]], capacity: int, first_sequence: int) -> list[tuple[int, int, int, int]]:
    """Place the pieces that fill no sequence of their class: (length, rank, sequence, offset)."""
    used: list[int] = []
    placed = []
    for size, pieces in sorted(left, reverse=True):
        at = 0
        for rank in range(pieces):
            while at < len(used) and used[at] + size > capacity:
                at += 1
            if at == len(used):
                used.append(0)
            placed.append((size, rank, first_sequence + at, used[at]))
            used[at] += size
    return placed


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack the texts of ``documents`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    Every document is encoded whole with the vocabulary file ``tokenizer`` and ends with
    ``end_id``. One row per piece: ``doc_id``, ``doc_tokens``, ``start`` (its document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` there. A null or empty text is its end id alone; repeated rows and repeated or
    null ids are packed as they come; other columns are ignored; no rows give no pieces.

    Workers number their pieces within each class; the counts of (worker, class) then fix
    every place, so token ids are written once and never shuffled.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stage(texts.mapInArrow(_pieces(tokenizer, end_id, capacity), PIECES), "pieces")

    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        F.struct("task", "length").alias("part"), F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")
    )
    totals = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}

    classes, left, sequences = [], [], 0
    for count in piece_counts(capacity):
        size = capacity // count
        full, rest = divmod(totals.get(size, 0), count)
        classes.append((size, count, sequences, full * count))
        left.append((size, rest))
        sequences += full
    # One row per class, and less than one sequence of pieces per class.
    by_class = spark.createDataFrame(classes, "length long, per_sequence long, first_sequence long, in_full long")
    rest = spark.createDataFrame(
        _first_fit(left, capacity, sequences), "length long, rank long, rest_sequence long, rest_offset long"
    )

    placed = join_small(pieces.withColumn("part", F.struct("task", "length")), before, "part", "inner")
    placed = placed.withColumn("place", F.col("before") + F.col("number")).join(F.broadcast(by_class), "length")
    placed = placed.withColumn("rank", F.col("place") - F.col("in_full")).join(F.broadcast(rest), ["length", "rank"], "left")
    full = F.col("rank") < 0
    return placed.select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        F.when(full, F.col("first_sequence") + F.floor(F.col("place") / F.col("per_sequence")))
        .otherwise(F.col("rest_sequence"))
        .alias("sequence_id"),
        F.when(full, F.col("place") % F.col("per_sequence") * F.col("length"))
        .otherwise(F.col("rest_offset"))
        .alias("offset"),
    )
