"""Column-level helpers: JSON, null defaults, casts, dates, display text and aggregates."""

from marquee.functions.aggregates import positive_count, positive_mean, round_half_even_2
from marquee.functions.json import (
    canonical_json,
    genre_names,
    join_names,
    json_extract,
    platform_names,
)
from marquee.functions.values import (
    day_offset,
    display_value,
    empty_array_if_null,
    empty_as_null,
    false_if_null,
    iso_date_or_null,
    labelled_metric,
    release_bucket,
    release_month,
    source_url,
    split_labels,
    strict_timestamp,
)

__all__ = [
    "canonical_json",
    "day_offset",
    "display_value",
    "empty_array_if_null",
    "empty_as_null",
    "false_if_null",
    "genre_names",
    "iso_date_or_null",
    "join_names",
    "json_extract",
    "labelled_metric",
    "platform_names",
    "positive_count",
    "positive_mean",
    "release_bucket",
    "release_month",
    "round_half_even_2",
    "source_url",
    "split_labels",
    "strict_timestamp",
]
