"""Token ids stored as wavelet matrices: readable, countable and searchable without unpacking.

A shard is one Parquet file whose rows are blocks of consecutive documents. Each block
holds the wavelet matrix of its ids: one bit-plane per binary digit, highest first, where
every plane lists first the ids with a 0 in the plane above, then those with a 1, keeping
their order. Counting the ones before a position (``ranks`` has a running count for every
512 bits) leads from plane to plane.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.staging import text_slices
from marquee.llm.tokens import encoder

BLOCKS = "shard int, block int, doc_ids array<long>, doc_tokens array<long>, planes array<binary>, ranks array<binary>"
_STEP = 512


@dataclass
class WaveletMatrix:
    """A sequence of ids as bit-planes with running counts of ones."""

    size: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes, ranks, order = [], [], ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for shift in range(digits - 1, -1, -1):
            ones = (order >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            packed = np.concatenate([packed, np.zeros(-len(packed) % (_STEP // 8), np.uint8)])
            planes.append(packed)
            steps = np.bitwise_count(packed.view("<u8")).reshape(-1, _STEP // 64).sum(axis=1)
            ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4"))
            order = np.concatenate([order[~ones], order[ones]])
        return cls(len(ids), planes, ranks)

    def _ones(self, plane: int, ends: np.ndarray) -> np.ndarray:
        """Ones of a plane before each of ``ends``."""
        words = self.planes[plane].view("<u8")
        step = ends // _STEP
        found = self.ranks[plane][step].astype(np.int64)
        for k in range(_STEP // 64):
            bits = np.clip(ends - step * _STEP - 64 * k, 0, 64).astype(np.uint64)
            word = words[np.minimum(step * (_STEP // 64) + k, len(words) - 1)] if len(words) else np.zeros(len(ends), "<u8")
            mask = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << (bits & np.uint64(63))) - np.uint64(1))
            found += np.bitwise_count(word & mask)
        return found

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ranks[plane][-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.uint32)
        for plane, bits in enumerate(self.planes):
            one = bits[at // 8] >> (at % 8).astype(np.uint8) & 1
            ones = self._ones(plane, at)
            at = np.where(one == 1, self._zeros(plane) + ones, at - ones)
            ids = ids << np.uint32(1) | one
        return ids

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        digits = len(self.planes)
        if token < 0 or token >> digits:
            return 0, 0
        span = np.array([0, end], np.int64)
        for plane in range(digits):
            ones = self._ones(plane, span)
            span = self._zeros(plane) + ones if token >> (digits - 1 - plane) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (by default anywhere)."""
        low, high = self._span(token, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of ``token`` in ascending order."""
        low, high = self._span(token, self.size)
        at = np.arange(low, high)
        for plane in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.size, bitorder="little").astype(bool)
            zeros = self._zeros(plane)
            digit = token >> (len(self.planes) - 1 - plane) & 1
            at = np.flatnonzero(ones)[at - zeros] if digit else np.flatnonzero(~ones)[at]
        return at

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            zeros = self.size - np.count_nonzero(ones)
            above = np.empty_like(ids)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = above
        return ids


def matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one block as read from a shard."""
    planes = [np.frombuffer(x, np.uint8) for x in row["planes"]]
    return WaveletMatrix(sum(row["doc_tokens"]), planes, [np.frombuffer(x, "<u4") for x in row["ranks"]])


def _blocks(path: str, end_id: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for block, batch in enumerate(text_slices(batches)):
            ids, counts = encoder(path).encode(batch.column("text").to_pylist())
            stored = WaveletMatrix.build(np.insert(ids, np.cumsum(counts), end_id))
            row = {
                "shard": shard,
                "block": block,
                "doc_ids": batch.column("doc_id").to_pylist(),
                "doc_tokens": (counts + 1).tolist(),
                "planes": [x.tobytes() for x in stored.planes],
                "ranks": [x.tobytes() for x in stored.ranks],
            }
            yield pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

    return build


_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())),
        ("ranks", pa.list_(pa.binary())),
    ]
)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of ``documents`` (``doc_id``, ``text``) as shards in ascending ``doc_id`` order.

    Every whole text is encoded with the vocabulary file ``tokenizer`` and ends with ``end_id``;
    a null or empty text is its end id alone. Null ids come first, repeated ids stay side by side,
    other columns are ignored, and no rows make a store without blocks.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(tokenizer, end_id), BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store back: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the store; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = matrix(row).decode().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([row["shard"]] * len(sums), pa.int32()),
                        "block": pa.array([row["block"]] * len(sums), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "within": starts,
                        "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    documents = blocks.select("shard", "block", "doc_ids", "doc_tokens", "planes", "ranks").mapInArrow(
        unpack, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One number per shard, then running counts within each shard: both tables hold counts only.
    sizes = blocks.select("shard", "block", size.alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("before")).alias("first"))
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
