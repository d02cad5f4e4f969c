"""JSON column helpers: typed values at paths, name lists and canonical JSON text.

All of these are native Catalyst expressions (``from_json``, higher-order array
functions, VARIANT), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import schemas


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_extract(text: Column | str, path: str, data_type: str = "string") -> Column:
    """Value at a JSON path of a text column, cast to ``data_type``.

    A missing key, a JSON null or a null text give null.  Strings come back
    unquoted.  Numbers that do not fit the type give null rather than an error.
    """
    value = F.get_json_object(_col(text), path)
    if data_type == "string":
        return value
    return value.try_cast(data_type)


def rating_fields(text: Column | str) -> Column:
    """Parse the rating-board object text into ``struct<id, name, slug>`` (strings)."""
    return F.from_json(_col(text), schemas.RATING_OBJECT)


def to_bigint(text: Column) -> Column:
    """Integer text (or a JSON number rendered as text) as bigint; other text gives null."""
    return text.try_cast("bigint")


def platform_elements(text: Column | str) -> Column:
    """Elements of a platforms JSON array: ``platform{id, name, slug}`` and ``released_at``."""
    return F.from_json(_col(text), schemas.PLATFORM_ELEMENTS)


def genre_elements(text: Column | str) -> Column:
    """Elements of a genres JSON array: flat ``{id, name, slug}``."""
    return F.from_json(_col(text), schemas.GENRE_ELEMENTS)


def store_elements(text: Column | str) -> Column:
    """Elements of a stores JSON array: ``store{id, name, slug}``."""
    return F.from_json(_col(text), schemas.STORE_ELEMENTS)


def _distinct_sorted(names: Column) -> Column:
    named = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.array_sort(F.array_distinct(named))


def platform_names(text: Column | str) -> Column:
    """Distinct non-empty platform names of a platforms JSON array, in code-point order."""
    elements = F.from_json(_col(text), schemas.PLATFORM_NAMES_ONLY)
    return _distinct_sorted(F.transform(elements, lambda e: e["platform"]["name"]))


def genre_names(text: Column | str) -> Column:
    """Distinct non-empty genre names of a genres JSON array, in code-point order."""
    elements = F.from_json(_col(text), schemas.GENRE_NAMES_ONLY)
    return _distinct_sorted(F.transform(elements, lambda e: e["name"]))


def store_names(text: Column | str) -> Column:
    """Distinct non-empty store names of a stores JSON array, in code-point order."""
    elements = F.from_json(_col(text), schemas.STORE_NAMES_ONLY)
    return _distinct_sorted(F.transform(elements, lambda e: e["store"]["name"]))


def join_names(names: Column, separator: str = ", ") -> Column:
    """Join a name array with ``separator``; null when the array is null or empty."""
    return F.when(F.size(names) > 0, F.array_join(names, separator))


def canonical_json(value: Column, default: str | None = None) -> Column:
    """Serialize a VARIANT value to JSON text with sorted keys.

    A SQL null or a JSON null gives ``default`` (itself a JSON text, or None).
    """
    text = F.when(~F.is_variant_null(value), F.to_json(value))
    if default is None:
        return text
    return F.coalesce(text, F.lit(default))
