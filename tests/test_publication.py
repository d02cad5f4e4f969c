"""Publishing many dates: each from its own rows, all or nothing, others untouched."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.operators.quality import QualityGateError
from marquee.plans import check_jobs, publication, refresh
from marquee.plans import warehouse as W
from marquee.sources import files, tables

DAYS = [dt.date(2026, 5, 4), dt.date(2026, 5, 11), dt.date(2026, 5, 18)]


def _warehouse(spark) -> W.Warehouse:
    return W.Warehouse(tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))


@pytest.fixture(scope="module")
def archive(spark, small_dir):
    """Three archived dates, the second with a title that lacks its name."""
    rows = tables.snapshot_archive(spark, small_dir).where("snapshot_date < '2026-01-20' AND name IS NOT NULL")
    found = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())[:3]
    moved = None
    for old, new in zip(found, DAYS):
        one = rows.where(rows.snapshot_date == old).limit(40).selectExpr(
            f"date'{new}' AS snapshot_date",
            *(c if c != "name" or new != DAYS[1] else "nullif(name, first_value(name) OVER (ORDER BY game_id)) AS name" for c in rows.columns[1:]),
        )
        moved = one if moved is None else moved.union(one)
    return moved.checkpoint()


def test_dates_stand_alone_and_failed_ones_publish_nothing(spark, archive):
    wh = _warehouse(spark)
    rows = {r["snapshot_date"]: r for r in refresh.refresh_dates(archive, wh).summary.collect()}
    assert [rows[d]["published"] for d in DAYS] == [True, False, True]
    assert rows[DAYS[1]]["csv_rows"] is None and rows[DAYS[1]]["gate_failures"] > 0
    with pytest.raises(publication.NotPublished):
        publication.read_published(spark, wh, "release_calendar", DAYS[1])
    # A backfill of one date gives that date's row, and its tables.
    alone = _warehouse(spark)
    for date in DAYS:
        assert refresh.refresh_dates(archive, alone, date, date).summary.collect() == [rows[date]]
    for name in ("release_calendar", "top_titles", "window_summary", "headline_metrics", "platform_mix", "genre_mix", "upcoming_highlights"):
        for date in (DAYS[0], DAYS[2]):
            one, many = (publication.read_published(spark, w, name, date).collect() for w in (alone, wh))
            assert sorted(map(repr, one)) == sorted(map(repr, many)) and (one or name not in ("release_calendar", "window_summary"))
    csv = publication.published_csv(spark, wh, DAYS[2])
    assert spark.read.option("header", True).csv(csv).count() == rows[DAYS[2]]["csv_rows"]
    assert glob.glob(f"{csv}/part-*.csv")


def test_a_stopped_run_changes_nothing(spark, archive, monkeypatch):
    wh = _warehouse(spark)
    refresh.refresh_dates(archive.where("game_id % 2 = 0"), wh, DAYS[0], DAYS[0])
    shown = lambda: {name: publication.read_published(spark, wh, name).collect() for name in ("release_calendar", "top_titles")}
    before = shown()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(publication, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_dates(archive, wh)
    assert shown() == before
    monkeypatch.undo()
    with pytest.raises(QualityGateError):
        refresh.refresh_dates(archive, wh, fail_on_gate=True)
    assert len(shown()["release_calendar"]) > len(before["release_calendar"])
    assert sorted(publication.manifest(spark, wh).versions) == [str(DAYS[0]), str(DAYS[2])]


def test_commits_at_the_same_time_lose_nothing(spark):
    wh = _warehouse(spark)
    dates = [dt.date(2026, 1, 1) + dt.timedelta(days=n) for n in range(12)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda date: publication.commit(spark, wh, f"v{date}", [date]), dates))
    assert publication.manifest(spark, wh).versions == {str(d): f"v{d}" for d in dates}


@pytest.mark.parametrize("write", [lambda spark, path, text: files.write_new(spark, path, text), files._rename_new])
def test_a_file_is_created_once(spark, tmp_path, write):
    path = f"{tmp_path}/deep/name"
    assert write(spark, path, "first é") and not write(spark, path, "second")
    assert files.read(spark, path) == "first é" and files.names(spark, f"{tmp_path}/deep") == ["name"]
    assert files.names(spark, f"{tmp_path}/none") == []


def test_checks_read_each_relation_once(spark, small_dir, tmp_path):
    """One scan per relation, and one shuffle by key for all uniqueness and relationship checks."""
    raw = tables.game_snapshots(spark, small_dir).where("snapshot_date = '2026-10-30'")
    relations = check_jobs.gate_relations(raw)
    for name, rows in relations.items():
        rows.write.parquet(f"{tmp_path}/{name}")
        relations[name] = spark.read.parquet(f"{tmp_path}/{name}")
    plan = check_jobs.gate_results(relations)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == len(relations)
    executed = check_jobs.gate_results(relations)._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning(domain") == 2
    assert executed.count("Exchange ") == 3
