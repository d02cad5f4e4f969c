"""The remote list API as a Spark data source.

A request sequence is an as-of date, an optional catalog shard and a segment.
Filters on ``snapshot_date``, ``shard_id`` and ``segment`` decide which sequences are requested at
all (with ``spark.sql.python.filterPushdown.enabled``); those left are dealt over at most
``max_partitions`` input partitions, which bounds how many requests run at once.  Executors
page through each sequence with the same stop rules as landed files (stop before an empty page, after a page without
``next``, at ``max_pages``), retrying transport and JSON errors with a linear
backoff.  The rows are the ``catalog_pages`` shape, so fetched pages can be
landed once and then flow through the same reader as landed files.

The transport is pluggable (``transport`` option, ``module:factory``); the
factory receives the reader options and returns a callable ``url -> bytes``.
The API key is read on the executor from the environment variable named by
``api_key_env`` and never appears in options, plans or error messages.

Register with ``spark.dataSource.register(CatalogApiDataSource)``, then::

    spark.read.format("catalog_api")
        .option("requests", '[{"as_of": "2026-11-05", "shard": 1}]')
        .load()
"""

from __future__ import annotations

import datetime as dt
import hashlib
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import operator
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

FORMAT_NAME = "catalog_api"
DEFAULT_BASE_URL = "https://api.catalog.example/v1"
SCHEMA = (
    "page_id bigint, snapshot_date date, shard_id bigint, segment string, page_number int, "
    "file_name string, fetched_at timestamp_ntz, body string, attempts int, error string"
)
ORDERING = {"recent": "-released", "upcoming": "released"}
WINDOW_DAYS = 365


class FetchError(RuntimeError):
    """A request that still failed after every attempt."""


def urllib_transport(options: dict) -> Callable[[str], bytes]:
    """Plain HTTP GET with a timeout."""
    timeout = float(options.get("timeout_seconds", "30"))
    headers = {"User-Agent": "marquee-catalog-reader/0.1"}

    def get(url: str) -> bytes:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as resp:
            return resp.read()

    return get


def _load_transport(options: dict) -> Callable[[str], bytes]:
    spec = options.get("transport")
    if not spec:
        return urllib_transport(options)
    module, _, factory = spec.partition(":")
    return getattr(importlib.import_module(module), factory)(options)


class Sequence(NamedTuple):
    """One walk over list pages, under the names of the columns that tell it from others."""

    snapshot_date: dt.date
    shard_id: int | None
    segment: str


class RequestPartition(InputPartition):
    """Sequences that one task requests, one after another."""

    def __init__(self, sequences: list[Sequence]):
        super().__init__(tuple(sequences))
        self.sequences = sequences


#: Filters that a sequence can answer by itself, and when it holds a row that passes.
_ANSWERED: dict[type[Filter], Callable] = {
    EqualTo: operator.eq,
    In: lambda found, values: found in values,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
}


def request_url(base: str, key: str, as_of: dt.date, shard: int | None, segment: str, page: int, page_size: int) -> str:
    """The list request of one page (recent: ``[d-365, d]`` newest first; upcoming: ``[d+1, d+365]``)."""
    if segment == "recent":
        start, end = as_of - dt.timedelta(days=WINDOW_DAYS), as_of
    else:
        start, end = as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=WINDOW_DAYS)
    params = {
        "key": key,
        "dates": f"{start.isoformat()},{end.isoformat()}",
        "ordering": ORDERING[segment],
        "page_size": page_size,
        "page": page,
    }
    if shard is not None:
        params["shard"] = shard
    return f"{base.rstrip('/')}/games?{urllib.parse.urlencode(params)}"


def fetch_with_retries(
    get: Callable[[str], bytes], url: str, attempts: int, backoff: float, sleep=time.sleep
) -> tuple[dict, str, int]:
    """GET and decode one page, retrying transport, timeout and JSON errors.

    Waits ``backoff * attempt`` seconds between attempts; raises
    :class:`FetchError` (without the URL, which carries the key) after the last.
    """
    last: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            text = get(url).decode("utf-8")
            payload = json.loads(text)
            if not isinstance(payload, dict):
                raise json.JSONDecodeError("page is not a JSON object", text, 0)
            return payload, text, attempt
        except (urllib.error.URLError, TimeoutError, OSError, json.JSONDecodeError, UnicodeDecodeError) as exc:
            last = exc
            if attempt < attempts:
                sleep(backoff * attempt)
    raise FetchError(f"request failed after {attempts} attempts: {type(last).__name__}: {last}")


class CatalogApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.wanted: list[tuple[str, type[Filter], object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters that whole sequences pass or fail; Spark applies the others."""
        for given in filters:
            column = given.attribute[0] if type(given) in _ANSWERED and len(given.attribute) == 1 else None
            if column in Sequence._fields:
                self.wanted.append((column, type(given), given.value))
            else:
                yield given

    def _passes(self, sequence: Sequence) -> bool:
        found = ((getattr(sequence, column), _ANSWERED[kind], value) for column, kind, value in self.wanted)
        return all(own is not None and test(own, value) for own, test, value in found)

    def partitions(self) -> list[InputPartition]:
        requests = json.loads(self.options.get("requests", "[]"))
        segments = [s for s in self.options.get("segments", "recent,upcoming").split(",") if s]
        every = (Sequence(dt.date.fromisoformat(r["as_of"]), r.get("shard"), segment) for r in requests for segment in segments)
        left = list(filter(self._passes, every))
        count = min(len(left), int(self.options.get("max_partitions", "64")))
        # A source without partitions would be read as one of unknown content.
        return [RequestPartition(left[i::count]) for i in range(count)] or [RequestPartition([])]

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        for sequence in partition.sequences:
            yield from self._read_sequence(*sequence)

    def _read_sequence(self, as_of: dt.date, shard: int | None, segment: str) -> Iterator[tuple]:
        opts = self.options
        key = os.environ.get(opts.get("api_key_env", "CATALOG_API_KEY"), "")
        if not key and not opts.get("transport"):
            raise ValueError("an API key is required for live requests")
        get = _load_transport(opts)
        base = opts.get("base_url", DEFAULT_BASE_URL)
        page_size = int(opts.get("page_size", "40"))
        max_pages = int(opts.get("max_pages", "3"))
        attempts = int(opts.get("retry_attempts", "3"))
        backoff = float(opts.get("retry_backoff_seconds", "1.0"))
        record_errors = opts.get("on_error", "raise") == "record"
        for page in range(1, max_pages + 1):
            url = request_url(base, key, as_of, shard, segment, page, page_size)
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            name = f"{as_of.isoformat()}/shard={int(shard or 0):07d}/{segment}_page_{page}.json"
            page_id = int.from_bytes(hashlib.sha1(name.encode()).digest()[:8], "big") & 0x7FFFFFFFFFFFFFFF
            try:
                payload, text, used = fetch_with_retries(get, url, attempts, backoff)
            except FetchError as exc:
                if not record_errors:
                    raise
                yield (page_id, as_of, shard, segment, page, name, fetched_at, None, attempts, str(exc))
                return
            if not payload.get("results"):
                return
            yield (page_id, as_of, shard, segment, page, name, fetched_at, text, used, None)
            if not payload.get("next"):
                return


class CatalogApiDataSource(DataSource):
    """``spark.read.format("catalog_api")``: list pages fetched from the remote catalog."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return CatalogApiReader(self.options)
