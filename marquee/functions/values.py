"""Scalar column helpers: null defaults, strict casts, dates, links, labels and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Timestamp text layout of the catalog's ``updated`` values (fraction optional).
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
ISO_DATE = "yyyy-MM-dd"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

#: Leading or trailing Unicode white space (Java's ``\s`` is ASCII-only without ``(?U)``);
#: the information separators U+001C..U+001F count as white space too.
UNICODE_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

#: Day counts of the snapshot window around an as-of date (fixed days, not years).
WINDOW_DAYS = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- null defaults -------------------------------------------------------------


def empty_as_null(c: Column | str) -> Column:
    """The empty string becomes null; a string of spaces is kept."""
    return F.nullif(_col(c), F.lit(""))


def false_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(False))


def empty_array_if_null(c: Column | str) -> Column:
    """JSON array text, with null replaced by ``'[]'``."""
    return F.coalesce(_col(c), F.lit("[]"))


# -- strict casts ----------------------------------------------------------------


def strict_timestamp(c: Column | str, name: str = "updated_at") -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text as TIMESTAMP_NTZ.

    Null stays null; any other text that does not parse fails the query instead
    of turning into a silent null, whatever the session's ANSI setting.
    """
    text = _col(c)
    parsed = F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast(T.TimestampNTZType()))
    return F.when(text.isNull(), F.lit(None).cast(T.TimestampNTZType())).otherwise(
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"unparsable {name} timestamp: "), text)).cast(
                T.TimestampNTZType()
            ),
        )
    )


def iso_date_or_null(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; empty, null or malformed text gives null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, ISO_DATE))


# -- dates -----------------------------------------------------------------------


def release_month(released: Column | str) -> Column:
    """First day of the release month, as a date (null stays null)."""
    return F.trunc(_col(released), "month")


def day_offset(snapshot_date: Column | str, released: Column | str) -> Column:
    """Signed whole days from the snapshot date to the release, as bigint."""
    return F.datediff(_col(released), _col(snapshot_date)).cast("bigint")


def release_bucket(snapshot_date: Column | str, released: Column | str) -> Column:
    """``tba`` without a date, ``upcoming`` after the snapshot date, else ``recent``."""
    released = _col(released)
    return (
        F.when(released.isNull(), F.lit("tba"))
        .when(released > _col(snapshot_date), F.lit("upcoming"))
        .otherwise(F.lit("recent"))
    )


# -- links and labels ------------------------------------------------------------


def source_url(slug: Column | str, prefix: str) -> Column:
    """``prefix`` followed by the slug, unescaped; a null slug gives null."""
    return F.concat(F.lit(prefix), _col(slug))


def split_labels(joined: Column | str) -> Column:
    """Split a comma-joined list, strip Unicode white space from each piece, drop empties."""
    pieces = F.split(_col(joined), ",")
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, UNICODE_EDGE_SPACE, ""))
    return F.filter(stripped, lambda p: p != F.lit(""))


# -- display text ----------------------------------------------------------------


def _whole_with_commas(x: Column) -> Column:
    return F.format_number(x, 0)


def _two_places_trimmed(x: Column) -> Column:
    fixed = F.regexp_replace(F.format_number(x, 2), ",", "")
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")


def display_value(c: Column | str, data_type: T.DataType) -> Column:
    """Report text of a typed value.

    null is ``n/a``; integers and whole doubles get comma thousands separators;
    other doubles two decimals with trailing zeros cut; dates ``yyyy-MM-dd``;
    midnight timestamps their date, other timestamps ``yyyy-MM-dd HH:mm:ss``;
    booleans ``True``/``False``.
    """
    x = _col(c)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        text = _whole_with_commas(x)
    elif isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = x.cast("double")
        whole = (d == F.floor(d)) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
        text = F.when(whole, _whole_with_commas(d)).otherwise(_two_places_trimmed(d))
    elif isinstance(data_type, T.DateType):
        text = F.date_format(x, ISO_DATE)
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        midnight = F.date_format(x, "HH:mm:ss.SSSSSS") == F.lit("00:00:00.000000")
        text = F.when(midnight, F.date_format(x, ISO_DATE)).otherwise(
            F.date_format(x, "yyyy-MM-dd HH:mm:ss")
        )
    elif isinstance(data_type, T.BooleanType):
        text = F.when(x, F.lit("True")).otherwise(F.lit("False"))
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit("n/a"))


def labelled_metric(c: Column | str, data_type: T.DataType, label: str) -> Column:
    """``label`` followed by the display text, or ``n/a`` alone for a null value."""
    x = _col(c)
    return F.when(x.isNull(), F.lit("n/a")).otherwise(
        F.concat(F.lit(label), display_value(x, data_type))
    )
