"""Aggregate expressions used by the digest: rated counts, rated means and sort keys.

They are ordinary Spark aggregates, so partial aggregation runs map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_count(c: Column | str) -> Column:
    """Number of values above 0 (zero means unrated; nulls do not count)."""
    return F.count_if(_col(c) > 0).cast("bigint")


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places, ties to even on its exact binary value.

    ``format_number`` rounds HALF_EVEN on the exact binary expansion, which is
    what a correctly rounded ``round(x, 2)`` on a double does; Spark's own
    ``round`` rounds half up and ``bround`` rounds the decimal text.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def positive_mean(c: Column | str) -> Column:
    """Mean of the values above 0, rounded to 2 places (ties to even); null if none.

    The sum is taken as an exact decimal and divided once at the end, so the
    result cannot depend on how rows were partitioned.
    """
    value = _col(c)
    rated = F.when(value > 0, value.cast("decimal(20,6)"))
    mean = F.sum(rated).cast("double") / F.count(rated)
    return F.when(F.count(rated) > 0, round_half_even_2(mean))


def desc_key(c: Column | str) -> list[Column]:
    """Sort-key fields for descending order with nulls last, for use inside ``min_by``."""
    x = _col(c)
    return [x.isNull(), -x]


def asc_key(c: Column | str) -> list[Column]:
    """Sort-key fields for ascending order with nulls last, for use inside ``min_by``."""
    x = _col(c)
    return [x.isNull(), x]


def date_desc_key(c: Column | str) -> list[Column]:
    x = _col(c)
    return [x.isNull(), -F.unix_date(x)]


def sort_key(*parts: list[Column]) -> Column:
    """A struct whose natural order is the lexicographic order of the given key parts."""
    fields = [f for part in parts for f in part]
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])
