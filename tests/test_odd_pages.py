"""Page bodies that are almost right, loads without records, and what a refresh publishes.

All page texts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from marquee import schemas
from marquee.operators.quality import QualityGateError
from marquee.plans import ingest, publication, refresh
from marquee.plans import warehouse as W
from marquee.sources import pages as P

from pages_fixture import D1, D2, D3, Pages, body, record


def _frame(spark, pages: Pages):
    return spark.createDataFrame(pages.rows, schemas.CATALOG_PAGES)


def _warehouse(spark, tables_dir) -> W.Warehouse:
    wh = W.Warehouse(tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    W.bootstrap(spark, tables_dir, wh)
    return wh


TWICE = '{"id": 5, "name": "A", "name": "B"}'


def test_corrupt_means_not_one_object(spark):
    texts = {
        '{"results": "x"}': (False, 0),
        '{"results": {}}': (False, 0),
        '{"results": null, "next": 5}': (False, 0),
        '{"results": [1, {"id": 2}]}': (False, 2),
        f'{{"results": [{TWICE}, {{"id": 6}}]}}': (False, 2),
        '{"results": []} junk': (True, None),
        "{} {}": (True, None),
        "[]": (True, None),
        "null": (True, None),
        "": (True, None),
    }
    pages = Pages()
    for n, text in enumerate(texts):
        pages.add(D1, n, "recent", 1, text)
    found = P.read_json_pages(_frame(spark, pages)).sort("shard_id").collect()
    assert {t: (r["is_corrupt"], r["result_count"]) for t, r in zip(texts, found)} == texts


def test_unreadable_record_is_rejected_not_lost(spark, small_dir):
    pages = Pages()
    pages.add(D1, 1, "recent", 1, '{"next": null, "results": [%s, %s]}' % (TWICE, json.dumps(record(6))))
    pages.add(D2, 1, "recent", 1, body([record(7), record(8)], has_next=False))
    wh = _warehouse(spark, small_dir)
    result = ingest.ingest_pages(_frame(spark, pages), wh)
    found = {r["snapshot_date"]: (r["failure"], r["rows_loaded"]) for r in result.summary.collect()}
    assert found == {D1: ("bad_record", 0), D2: (None, 2)}
    assert W.read_snapshots(spark, wh).where(f"snapshot_date = '{D2}'").count() == 2
    kept = spark.read.parquet(f"{wh.quarantine(result.token)}/records").collect()
    assert [r["record_text"].replace(" ", "") for r in kept] == [TWICE.replace(" ", "")]


def test_load_without_any_record_reports_an_empty_fetch(spark, small_dir):
    pages = Pages()
    pages.add(D3, 1, "recent", 2, body([record(1)]))
    result = ingest.ingest_pages(_frame(spark, pages), _warehouse(spark, small_dir))
    assert [(r["failure"], r["rows_loaded"]) for r in result.summary.collect()] == [("empty_fetch", 0)]


def test_flat_folder_takes_date_and_shard_from_the_caller(spark, tmp_path):
    for n in (1, 2):
        (tmp_path / f"recent_page_{n}.json").write_text(body([record(n)]))
    found = P.landed_files(spark, str(tmp_path), D1, 3).collect()
    assert sorted((r["snapshot_date"], r["shard_id"], r["segment"], r["page_number"]) for r in found) == [
        (D1, 3, "recent", 1),
        (D1, 3, "recent", 2),
    ]
    with pytest.raises(Exception, match="no date, shard or segment known"):
        P.landed_files(spark, str(tmp_path)).collect()


def test_refresh_publishes_a_chosen_date_or_raises(spark, small_dir):
    good, bad = Pages(), Pages()
    recent = [record(n, released="2026-10-20") for n in range(1, 8)]
    good.add(D1, 1, "recent", 1, body(recent, has_next=False))
    good.add(D1, 1, "upcoming", 1, body([record(n) for n in range(20, 30)], has_next=False))
    wh = _warehouse(spark, small_dir)
    result = refresh.full_refresh(_frame(spark, good), wh, snapshot_date=D1, fail_on_gate=True)
    row = result.summary.first()
    assert row["published"] and row["snapshot_date"] == D1 and row["calendar_rows"] == row["csv_rows"] == 17
    shown = lambda name: publication.read_published(spark, wh, name)
    assert shown("release_calendar").count() == 17
    assert shown("window_summary").count() == 5 and shown("headline_metrics").first()["total_titles"] == 17
    bad.add(D2, 1, "recent", 1, body([record(1, name=None)], has_next=False))
    with pytest.raises(QualityGateError):
        refresh.full_refresh(_frame(spark, bad), wh, snapshot_date=D2, fail_on_gate=True)
    assert shown("release_calendar").select("snapshot_date").distinct().first()[0] == D1


def test_timestamps_keep_their_text_in_any_session_zone(spark):
    from marquee.functions.values import strict_timestamp

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2026-03-08T02:30:00",)], "t string").select(strict_timestamp("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == dt.datetime(2026, 3, 8, 2, 30)
