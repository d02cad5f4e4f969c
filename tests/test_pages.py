"""Stop rules, record shaping, per-date outcomes and rejects over hand-built landed pages."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from marquee.plans import ingest, page_jobs
from marquee.plans import warehouse as W
from marquee.sources import pages as P

from pages_fixture import D1, D2, D3, D4, build, pages_frame


@pytest.fixture(scope="module")
def wh(spark):
    return W.Warehouse(tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))


@pytest.fixture(scope="module")
def fetch(spark, wh):
    return ingest.check_pages(pages_frame(spark), wh, "t")


def _reached(fetch):
    return {(r.snapshot_date, r.shard_id, r.segment, r.page_number): r for r in fetch.reached.collect()}


def test_stop_rules(fetch):
    reached = _reached(fetch)
    assert sorted(k for k in reached if k[0] == D1) == sorted(
        [
            (D1, 1, "recent", 1),
            (D1, 1, "recent", 2),
            (D1, 1, "recent", 3),
            (D1, 1, "upcoming", 1),
            (D1, 2, "recent", 1),
            (D1, 2, "upcoming", 1),
        ]
    )
    # The later landing of a re-landed page is the one read.
    later = max(r[0] for r in build() if r[1] == D1 and r[2] == 2 and r[3] == "upcoming" and r[4] == 1)
    assert reached[(D1, 2, "upcoming", 1)].page_id == later
    # A truncated page is reached, flagged, and ends its sequence.
    assert reached[(D2, 1, "recent", 2)].is_corrupt is True
    assert reached[(D2, 1, "recent", 2)].result_count is None
    assert not any(k[0] == D3 for k in reached)


def test_stop_rules_match_a_plain_walk(fetch):
    """The distributed walk agrees with a direct loop over each page sequence."""
    latest = {}
    for pid, d, shard, seg, n, _, at, text in build():
        key = (d, shard, seg, n)
        if key not in latest or (at, pid) > (latest[key][0], latest[key][1]):
            latest[key] = (at, pid, text)
    want = set()
    for d, shard, seg in {k[:3] for k in latest}:
        for n in range(1, P.MAX_PAGES + 1):
            if (d, shard, seg, n) not in latest:
                break
            text = latest[(d, shard, seg, n)][2]
            try:
                env = json.loads(text)
            except ValueError:
                want.add((d, shard, seg, n))
                break
            if not env.get("results"):
                break
            want.add((d, shard, seg, n))
            if not env.get("next"):
                break
    assert set(_reached(fetch)) == want


def test_outcomes(fetch):
    got = {r.snapshot_date: r for r in fetch.outcomes.collect()}
    assert got[D1].failure is None
    assert (got[D1].pages_fetched, got[D1].segments_fetched, got[D1].records) == (6, 2, 7)
    assert got[D2].failure == P.CORRUPT_PAGE
    assert got[D3].failure == P.EMPTY_FETCH and got[D3].records == 0
    assert got[D4].failure == P.BAD_RECORD


def test_rejects(spark, fetch, wh):
    rejects = ingest.quarantine(pages_frame(spark), fetch, wh, "t")
    got = sorted((r.snapshot_date, r.problem, r.game_id) for r in rejects.collect())
    assert got == sorted(
        [
            (D2, "corrupt_page", None),
            (D3, "empty_fetch", None),
            (D4, "bad_released", 601),
            (D4, "missing_id", None),
            (D4, "duplicate_id", 602),
        ]
    )


def test_shaped_records(spark):
    rows = {r.game_id: r for r in page_jobs.shaped_records(pages_frame(spark)).collect()}
    assert set(rows) == {101, 102, 103, 201, 202, 301, 402}
    odd = rows[301]
    assert odd.name is None and odd.rating == 3.5 and odd.added == 7
    assert rows[202].game_id == 202
    good = rows[101]
    assert good.name == "Game 101" and good.released == dt.date(2026, 12, 1) and good.tba is False
    assert good.window_start_date == D1 - dt.timedelta(days=365)
    assert json.loads(good.platforms_json) == [{"platform": {"id": 4, "name": "PC", "slug": "pc"}}]
    assert good.stores_json == "[]" and json.loads(good.esrb_rating_json)["name"] == "Mature"
    assert good.background_image_url is None
    assert len({r.run_id for r in rows.values()}) == 1


def test_shaped_name_absent_is_unknown(spark):
    rec = {"id": 7, "released": "", "tba": None}
    rows = [(1, D1, 1, "recent", 1, "f", dt.datetime(2026, 11, 1), json.dumps({"next": None, "results": [rec]}))]
    from marquee import schemas

    r = page_jobs.shaped_records(spark.createDataFrame(rows, schemas.CATALOG_PAGES)).first()
    assert r.name == P.UNKNOWN_TITLE and r.released is None and r.tba is False
    assert r.platforms_json == "[]" and r.esrb_rating_json is None


def test_run_ids_are_stable(spark):
    df = spark.createDataFrame([(D1,), (D2,)], "d date")
    a = [r[0] for r in df.select(P.run_id_for("tok", "d")).collect()]
    b = [r[0] for r in df.select(P.run_id_for("tok", "d")).collect()]
    assert a == b and a[0] != a[1] and len(a[0]) == 36


def test_fetch_coverage(spark):
    cov = {(r.snapshot_date, r.shard_id, r.segment): r for r in P.fetch_coverage(pages_frame(spark)).collect()}
    capped = cov[(D1, 1, "recent")]
    assert (capped.pages_landed, capped.pages_reached, capped.records) == (4, 3, 3)
    assert capped.reported_count == 99 and capped.more_pages and capped.short_fetch
    last = cov[(D1, 1, "upcoming")]
    assert (last.pages_landed, last.pages_reached, last.records, last.more_pages) == (2, 1, 2, False)
    html_only = cov[(D3, 1, "upcoming")]
    assert (html_only.pages_reached, html_only.records, html_only.reported_count) == (0, 0, None)
    assert html_only.short_fetch is False
    assert len(cov) == len({(r[1], r[2], r[3]) for r in build()})


def test_landed_files_round_trip(spark, tmp_path):
    """Pages written as landed files read back with the same keys, bodies and stop-rule result."""
    latest = {}
    for row in build():
        pid, d, shard, seg, n, name, at, text = row
        if (d, shard, seg, n) not in latest or at >= latest[(d, shard, seg, n)][6]:
            latest[(d, shard, seg, n)] = row
    for pid, d, shard, seg, n, name, at, text in list(latest.values()):
        # Bodies may span lines.
        text = text.replace(", ", ",\n")
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        latest[d, shard, seg, n] = (*latest[d, shard, seg, n][:7], text)
    (tmp_path / "notes.txt").write_text("not a page")
    read = P.landed_files(spark, str(tmp_path))
    got = {(r.snapshot_date, r.shard_id, r.segment, r.page_number): (r.file_name, r.body) for r in read.collect()}
    assert got == {k: (v[5], v[7]) for k, v in latest.items()}
    from_files = {tuple(r)[:4] for r in P.bound_pages(read).collect()}
    from_rows = {tuple(r)[:4] for r in P.bound_pages(pages_frame(spark)).collect()}
    assert from_files == from_rows
