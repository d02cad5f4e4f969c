"""The write path: partition replacement, restarts, the ledger, marts and the CSV export."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import models as M
from marquee.operators import ranking as R
from marquee.operators import snapshot as S
from marquee.plans import ingest as I
from marquee.plans import refresh as E
from marquee.plans import warehouse as W
from marquee.sources import tables

from pages_fixture import D1, D2, D4, pages_frame

CONTENT = [c for c in schemas.SNAPSHOT_COLUMNS if c != "run_id"]


def _fresh(spark, tables_dir) -> W.Warehouse:
    wh = W.Warehouse(tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    W.bootstrap(spark, tables_dir, wh)
    return wh


def _content(df):
    return sorted((tuple(r) for r in df.select(*CONTENT).collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    wh = _fresh(spark, small_dir)
    result = I.ingest_pages(pages_frame(spark), wh, token="first")
    return wh, result


def test_history_of_many_dates_is_copied_whole(spark, small_dir, monkeypatch):
    monkeypatch.setattr(W, "OPEN_DATES", 2)
    history = tables.game_snapshots(spark, small_dir)
    assert history.select("snapshot_date").distinct().count() > 2
    assert _content(W.read_snapshots(spark, _fresh(spark, small_dir))) == _content(history)


def test_loaded_dates_replaced_whole_others_untouched(spark, small_dir, loaded):
    wh, result = loaded
    after = W.read_snapshots(spark, wh)
    before = tables.game_snapshots(spark, small_dir)
    assert _content(after.where(F.col("snapshot_date") != D1)) == _content(before.where(F.col("snapshot_date") != D1))
    d1 = after.where(F.col("snapshot_date") == D1)
    assert sorted(r.game_id for r in d1.collect()) == [101, 102, 103, 201, 202, 301, 402]
    status = {r.snapshot_date: (r.status, r.failure) for r in result.summary.collect()}
    assert status[D1] == ("succeeded", None)
    assert status[D2] == ("failed", "corrupt_page")
    assert status[D4] == ("failed", "bad_record")


def test_ledger_is_appended_not_rewritten(spark, small_dir, loaded):
    wh, result = loaded
    ledger = W.read_ledger(spark, wh)
    old = tables.load_runs(spark, small_dir)
    assert sorted(map(tuple, old.collect()), key=repr) == sorted(
        map(tuple, ledger.join(old.select("log_id").distinct(), "log_id", "left_semi").select(*old.columns).collect()),
        key=repr,
    )
    new = [r for r in result.transitions.collect()]
    assert [(r.snapshot_date, r.status) for r in sorted(new, key=lambda r: r.status)] == [
        (D1, "running"),
        (D1, "succeeded"),
    ]
    current = W.ingestion_runs(ledger).where(F.col("snapshot_date") == D1).collect()
    assert any(r.status == "succeeded" and r.rows_loaded == 7 for r in current)
    ids = [r.log_id for r in ledger.select("log_id").distinct().collect()]
    assert len(ids) == len(set(ids)) and max(ids) == old.agg(F.max("log_id")).first()[0] + 2


def test_rerun_and_resume_give_the_same_table(spark, small_dir, loaded):
    wh_once, _ = loaded
    wh = _fresh(spark, small_dir)
    pages = pages_frame(spark)
    for stop in (I.STOP_AFTER_STAGE, I.STOP_AFTER_RUNNING, I.STOP_AFTER_WRITE):
        with pytest.raises(I.IngestionStopped):
            I.ingest_pages(pages, wh, stop_after=stop)
    I.ingest_pages(pages, wh)
    I.ingest_pages(pages, wh)
    assert _content(W.read_snapshots(spark, wh)) == _content(W.read_snapshots(spark, wh_once))


def test_csv_export_round_trip(spark, small_dir):
    wh = W.Warehouse(tempfile.mkdtemp(prefix="csv-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    raw = tables.game_snapshots(spark, small_dir)
    as_of = E.newest_date(raw)
    calendar = M.release_calendar(S.snapshot_for_date(raw, as_of))
    n = E.export_calendar_csv(calendar, wh, as_of)
    expected = R.calendar_export(calendar).orderBy("export_position").collect()
    assert n == len(expected)
    rows = []
    for part in sorted(glob.glob(os.path.join(wh.export_csv(as_of).removeprefix("file:"), "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            content = list(csv.reader(fh))
        if content:
            assert content[0] == R.EXPORT_COLUMNS
            rows.extend(content[1:])
    assert len(rows) == n
    # Part files in name order hold the rows in export order.
    assert [int(r[3]) for r in rows] == [e.game_id for e in expected]
    back = spark.read.schema(calendar.select(*R.EXPORT_COLUMNS).schema).option("header", True).csv(
        wh.export_csv(as_of)
    )
    want = sorted((tuple(r) for r in calendar.select(*R.EXPORT_COLUMNS).collect()), key=repr)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    # An empty field reads back as null, so empty strings are compared as nulls.
    norm = lambda rs: [tuple(None if v == "" else v for v in r) for r in rs]
    assert norm(got) == norm(want)


def test_publish_replaces_in_full(spark, small_dir):
    wh = W.Warehouse(tempfile.mkdtemp(prefix="marts-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    history = tables.game_snapshots(spark, small_dir)
    as_of = E.newest_date(history)
    calendar = M.release_calendar(S.snapshot_for_date(history, as_of))
    top = R.top_titles(calendar)
    E.publish_marts(calendar.limit(3), top, wh, as_of)
    cal_mart, top_mart = E.publish_marts(calendar, top, wh, as_of)
    assert cal_mart.count() == calendar.count()
    assert sorted(map(tuple, top_mart.collect()), key=repr) == sorted(map(tuple, top.collect()), key=repr)


def test_full_refresh_publishes_nothing_when_gate_fails(spark, small_dir):
    wh = _fresh(spark, small_dir)
    # The pages hold a title without a name.
    result = E.full_refresh(pages_frame(spark), wh, snapshot_date=D1)
    s = result.summary.first()
    assert s.dates_loaded == 1 and s.rows_loaded == 7
    assert s.gate_failures > 0 and not s.published and s.csv_rows is None
    assert not any(os.path.exists(f"{wh.root}/{name}") for name in ("versions", "manifests", "exports"))
