"""Mergeable document fingerprints: the k smallest hashes of a text's word shingles.

All functions are column expressions. The sketch of a text in parts is ``merge`` of the
parts' sketches (shingles across a cut aside), so fingerprints of books, sites or crawls
follow from stored ones. Sketches of at most ``SIZE`` shingles are the whole set, and then
every estimate is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 256
SHINGLE_WORDS = 5


def bottom(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def add_sketch(rows: DataFrame, text: str, to: str, size: int = SIZE) -> DataFrame:
    """Add column ``to``: the sketch of column ``text`` over runs of five words.

    A shorter text is one shingle; a null, empty or blank one has an empty sketch.
    ``to`` replaces a column of that name; every other column stays as it is.
    """
    words = f"{to}__words"
    hashed = rows.withColumn(words, F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), ""))
    hashed = hashed.withColumn(words, F.transform(words, lambda word: F.xxhash64(word)))
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS))),
    )
    empty = F.array().cast("array<bigint>")
    return hashed.withColumn(to, F.when(F.size(words) == 0, empty).otherwise(bottom(runs, size))).drop(words)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part of all shingles of two texts; 1 for two empty texts."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``.

    Counts the hashes of ``a`` in the range that the sketch of ``b`` covers.
    """
    seen = F.when(F.size(b) < size, a).otherwise(F.filter(a, lambda h: h <= F.array_max(b)))
    return (
        F.when(F.size(a) == 0, 1.0)
        .when(F.size(seen) == 0, 0.0)
        .otherwise(F.size(F.array_intersect(seen, b)) / F.size(seen))
    )


def shingle_count(a: Column, size: int = SIZE) -> Column:
    """Estimated distinct shingles: exact below ``size``, else from how small the last hash is."""
    share = (F.array_max(a).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def as_text(a: Column) -> Column:
    """The sketch as text: hexadecimal hashes with commas between."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), ",")
