"""The remote-API reader: request URLs, retries with backoff, paging rules, error text.

No network: a fake transport answers from a dict of made-up pages.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import urllib.error
import urllib.parse

import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan

from marquee.sources import api

KEY = "made-up-test-key"


def test_request_url_windows():
    as_of = dt.date(2026, 4, 8)
    recent = urllib.parse.parse_qs(urllib.parse.urlparse(api.request_url("https://x/v1/", KEY, as_of, None, "recent", 2, 40)).query)
    assert recent["dates"] == ["2025-04-08,2026-04-08"] and recent["ordering"] == ["-released"]
    assert recent["page"] == ["2"] and recent["page_size"] == ["40"] and "shard" not in recent
    upcoming = urllib.parse.parse_qs(urllib.parse.urlparse(api.request_url("https://x/v1", KEY, as_of, 7, "upcoming", 1, 40)).query)
    assert upcoming["dates"] == ["2026-04-09,2027-04-08"] and upcoming["ordering"] == ["released"]
    assert upcoming["shard"] == ["7"]


def test_retries_with_linear_backoff():
    calls, sleeps = [], []

    def flaky(url):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.URLError("temporary")
        if len(calls) == 2:
            return b"<html>busy</html>"
        return b'{"results": [], "next": null}'

    payload, text, used = api.fetch_with_retries(flaky, "u", attempts=3, backoff=0.5, sleep=sleeps.append)
    assert used == 3 and payload["next"] is None and sleeps == [0.5, 1.0]


def test_error_after_last_attempt_hides_the_url():
    def down(url):
        raise urllib.error.URLError("connection refused")

    with pytest.raises(api.FetchError) as err:
        api.fetch_with_retries(down, f"https://x/games?key={KEY}", attempts=2, backoff=0, sleep=lambda s: None)
    assert KEY not in str(err.value) and "after 2 attempts" in str(err.value)


PAGES = {}


def fake_server(options):
    """Transport factory: serve the made-up pages keyed by (segment, page)."""

    def get(url):
        q = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
        seg = "recent" if q["ordering"][0] == "-released" else "upcoming"
        return json.dumps(PAGES.get((seg, int(q["page"][0])), {"results": [], "next": None})).encode()

    return get


def test_reader_follows_the_stop_rules():
    PAGES.clear()
    PAGES[("recent", 1)] = {"results": [{"id": 1}], "next": "more"}
    PAGES[("recent", 2)] = {"results": [{"id": 2}], "next": "more"}
    PAGES[("recent", 3)] = {"results": [{"id": 3}], "next": "more"}
    PAGES[("recent", 4)] = {"results": [{"id": 4}], "next": None}
    PAGES[("upcoming", 1)] = {"results": [{"id": 5}], "next": None}
    PAGES[("upcoming", 2)] = {"results": [{"id": 6}], "next": None}
    reader = api.CatalogApiReader(
        {"requests": json.dumps([{"as_of": "2026-04-08", "shard": 3}]), "transport": f"{__name__}:fake_server"}
    )
    parts = reader.partitions()
    day = dt.date(2026, 4, 8)
    assert [p.sequences for p in parts] == [[(day, 3, "recent")], [(day, 3, "upcoming")]]
    rows = [r for p in parts for r in reader.read(p)]
    assert [(r[3], r[4]) for r in rows] == [("recent", 1), ("recent", 2), ("recent", 3), ("upcoming", 1)]
    assert all(r[9] is None and r[8] == 1 for r in rows)
    assert len({r[0] for r in rows}) == len(rows)


def test_live_requests_need_a_key(monkeypatch):
    monkeypatch.delenv("CATALOG_API_KEY", raising=False)
    reader = api.CatalogApiReader({"requests": json.dumps([{"as_of": "2026-04-08"}])})
    with pytest.raises(ValueError, match="API key"):
        list(reader.read(reader.partitions()[0]))


REQUESTED = []


def noting_server(options):
    """Transport factory: notes what is requested and answers with one made-up record."""

    def get(url):
        REQUESTED.append(urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["dates"][0])
        return b'{"results": [{"id": 1}], "next": null}'

    return get


def test_filters_decide_what_is_requested():
    days = [f"2026-04-0{n}" for n in range(1, 8)]
    options = {"requests": json.dumps([{"as_of": d, "shard": 1} for d in days]), "transport": f"{__name__}:noting_server", "max_partitions": "3"}
    reader = api.CatalogApiReader(options)
    assert sorted(len(p.sequences) for p in reader.partitions()) == [4, 5, 5]
    other = EqualTo(("page_number",), 1)
    given = [EqualTo(("segment",), "recent"), GreaterThan(("snapshot_date",), dt.date(2026, 4, 5)), other]
    assert list(reader.pushFilters(given)) == [other]
    REQUESTED.clear()
    rows = [r for p in reader.partitions() for r in reader.read(p)]
    assert [r[1] for r in rows] == [dt.date(2026, 4, 6), dt.date(2026, 4, 7)]
    assert REQUESTED == ["2025-04-06,2026-04-06", "2025-04-07,2026-04-07"]


def test_spark_pushes_its_filters(spark):
    spark.dataSource.register(api.CatalogApiDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    try:
        # The transport fails for every date but the one asked for.
        found = (
            spark.read.format("catalog_api")
            .option("requests", json.dumps([{"as_of": "2026-04-08"}, {"as_of": "2026-04-09"}]))
            .option("transport", "tests_api_transport:one_day")
            .load()
            .where("snapshot_date = '2026-04-08' AND segment = 'recent'")
        )
        with tempfile.TemporaryDirectory() as folder:
            with open(f"{folder}/tests_api_transport.py", "w") as file:
                file.write(ONE_DAY)
            spark.sparkContext.addPyFile(f"{folder}/tests_api_transport.py")
            assert [r["segment"] for r in found.collect()] == ["recent"]
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


ONE_DAY = """
def one_day(options):
    def get(url):
        assert "2025-04-08%2C2026-04-08" in url, url
        return b'{"results": [{"id": 1}], "next": null}'
    return get
"""
