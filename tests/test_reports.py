"""Report jobs without reference SQL, against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from marquee.operators import digest as D
from marquee.operators import ranking as R
from marquee.plans import load_jobs, page_jobs, snapshot_jobs

KEYS = ["snapshot_date", "segment", "page_number", "game_id"]


def test_union_segments_keeps_every_record(spark, small_dir):
    union = Counter(tuple(r) for r in page_jobs.union_segments(spark, small_dir).collect())
    shaped = Counter(tuple(r) for r in page_jobs.shape_records(spark, small_dir).select(*KEYS).collect())
    assert union == shaped


def _top(spark, rows):
    schema = (
        "title_group string, rank_in_group long, snapshot_date date, game_id long, game_name string, "
        "released date, days_from_snapshot long, primary_platform string, genre_names string, "
        "rating double, metacritic int, added int, source_url string"
    )
    return spark.createDataFrame(rows, schema)


def test_recent_highlights(spark):
    d = dt.date(2026, 10, 30)
    rows = [
        (R.RECENT_GROUP, i, d, i, f"T{i}", d - dt.timedelta(days=i), -i, "PC", None, None, None, 5, None)
        for i in range(1, 8)
    ] + [(R.UPCOMING_GROUP, 1, d, 99, "U", d + dt.timedelta(days=3), 3, "PC", "Action", 4.0, 80, 50, None)]
    out = D.recent_highlights(_top(spark, rows))
    # genres and rating are null in every kept row, so both columns go.
    assert out.columns == ["rank", "title", "release_date", "days_since_release", "platform"]
    got = [tuple(r) for r in out.collect()]
    assert got == [(i, f"T{i}", d - dt.timedelta(days=i), i, "PC") for i in range(1, 6)]


def test_upcoming_highlights_columns(spark, small_dir):
    top = snapshot_jobs.top_titles(spark, small_dir)
    out = D.upcoming_highlights(top)
    assert out.columns == ["rank", "title", "release_date", "days_until_release", "platform", "genres", "added"]
    want = sorted(
        (r.rank_in_group, r.game_name, r.added)
        for r in top.collect()
        if r.title_group == R.UPCOMING_GROUP and r.rank_in_group <= 5
    )
    assert [(r["rank"], r.title, r.added) for r in out.collect()] == want


def test_release_digest_sections(spark, small_dir):
    rows = load_jobs.release_digest(spark, small_dir).collect()
    sections = Counter(r.section for r in rows)
    assert set(sections) == {
        "coverage",
        "headline",
        "windows",
        "upcoming_highlights",
        "recent_highlights",
        "platform_mix",
        "genre_mix",
    }
    windows = snapshot_jobs.window_summary(spark, small_dir)
    # Each window is one labelled group holding one item per other column.
    assert sections["windows"] == 5 * (len(windows.columns) - 1)
    assert all(r.value is not None for r in rows)
    assert len({(r.section, r.position) for r in rows}) == len(rows)
