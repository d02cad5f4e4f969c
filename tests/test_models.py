"""Snapshot models, summaries and selections on hand-built titles. All titles are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marquee import schemas
from marquee.operators import digest, history, models, outlook, ranking, slips, snapshot
from marquee.plans import page_jobs
from marquee.sources import pages as P

OLD, DAY = dt.date(2026, 10, 29), dt.date(2026, 11, 5)
YEAR = dt.timedelta(days=365)


def platforms(*names, released_at=None):
    return json.dumps([{"platform": {"id": i, "name": n, "slug": n and n.lower()}, "released_at": released_at} for i, n in enumerate(names, 1)])


def genres(*names):
    return json.dumps([{"id": str(i), "name": n, "slug": ""} for i, n in enumerate(names, 1)])


def title(game_id, days=None, date=DAY, **values):
    """A snapshot row whose release lies ``days`` after its date."""
    row = dict.fromkeys(schemas.SNAPSHOT_COLUMNS) | {
        "snapshot_date": date, "window_start_date": date - YEAR, "window_end_date": date + YEAR, "run_id": "r",
        "segment": "recent", "page_number": 1, "game_id": game_id, "name": f"Game {game_id}",
        "released": None if days is None else date + dt.timedelta(days=days),
    }
    return tuple((row | values).values())


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        title(1, 0, slug="one", tba=None, updated_at="2026-10-01T10:00:00", rating=4.5, added=10, platforms_json=platforms("PC", "Amiga", "PC", ""),
              genres_json=genres("Puzzle", "Action", "Puzzle"), esrb_rating_json='{"name": "Teen"}'),
        title(2, 30, slug="", tba=True, rating=0.0, added=50, platforms_json=platforms(None, " "), genres_json=genres(" "), esrb_rating_json='{"name": ""}',
              stores_json='[{"id": 77, "store": {"id": 5, "name": "Shop", "slug": ""}}, {"id": 78, "store": {"id": 6, "name": ""}}]'),
        title(3, name=None, tba=True, platforms_json="[]"),
        title(4, -31, rating=3.0, metacritic=99, platforms_json=platforms("Zeta", "alpha", released_at="2026-10-05")),
        title(5, 91, added=7, rating=2.0),
        title(1, 9, date=OLD, platforms_json=platforms("PC")),
    ]
    return spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS)


@pytest.fixture(scope="module")
def latest(raw):
    return snapshot.latest_snapshot(raw)


def _by_id(rows, *columns):
    return {r["game_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in rows.collect()}


def test_latest_rows_are_those_of_the_greatest_date(raw, latest):
    assert sorted(r["game_id"] for r in latest.collect()) == [1, 2, 3, 4, 5]
    assert [r["game_id"] for r in snapshot.snapshot_for_date(raw, OLD).collect()] == [1]


def test_normalized_titles(latest):
    rows = snapshot.normalize_snapshot(latest, "https://shop.example/")
    assert _by_id(rows, "game_name", "source_url", "is_tba", "esrb_rating_name") == {
        1: ("Game 1", "https://shop.example/one", False, "Teen"),
        2: ("Game 2", "https://shop.example/", True, None),
        3: (None, None, True, None),
        4: ("Game 4", None, False, None),
        5: ("Game 5", None, False, None),
    }
    first = rows.where("game_id = 1").first()
    assert first["updated_at"] == dt.datetime(2026, 10, 1, 10) and first["stores_json"] == "[]"


def test_bridges_keep_named_elements(latest):
    found = lambda rows, *columns: sorted((tuple(r[c] for c in columns) for r in rows.collect()), key=repr)
    bridge = models.game_platforms(latest)
    assert found(bridge, "game_id", "platform_id", "platform_name", "platform_slug") == [
        (1, 1, "PC", "pc"), (1, 2, "Amiga", "amiga"), (1, 3, "PC", "pc"), (2, 2, " ", " "), (4, 1, "Zeta", "zeta"), (4, 2, "alpha", "alpha"),
    ]
    assert {r["platform_released_at"] for r in bridge.where("game_id = 4").collect()} == {dt.date(2026, 10, 5)}
    assert found(models.game_genres(latest), "game_id", "genre_id", "genre_name", "genre_slug") == [
        (1, 1, "Puzzle", None), (1, 2, "Action", None), (1, 3, "Puzzle", None), (2, 1, " ", None),
    ]
    assert found(models.game_stores(latest), "game_id", "store_id", "store_name", "store_slug") == [(2, 5, "Shop", None)]
    ranked = models.rank_platforms(bridge)
    assert found(ranked, "game_id", "platform_rank", "platform_name") == [
        (1, 1, "Amiga"), (1, 2, "PC"), (1, 3, "PC"), (2, 1, " "), (4, 1, "Zeta"), (4, 2, "alpha"),
    ]
    assert _by_id(models.platform_summary(bridge), "primary_platform", "platform_names") == {
        1: ("Amiga", "Amiga, PC"), 2: (" ", " "), 4: ("Zeta", "Zeta, alpha"),
    }
    assert _by_id(models.genre_summary(models.game_genres(latest)), "genre_names") == {1: "Action, Puzzle", 2: " "}


def test_calendar_has_one_row_per_title(latest):
    calendar = models.release_calendar(latest)
    assert _by_id(calendar, "release_bucket", "days_from_snapshot", "primary_platform", "platform_names", "genre_names") == {
        1: ("recent", 0, "Amiga", "Amiga, PC", "Action, Puzzle"),
        2: ("upcoming", 30, " ", " ", " "),
        3: ("tba", None, "Unknown", None, None),
        4: ("recent", -31, "Zeta", "Zeta, alpha", None),
        5: ("upcoming", 91, "Unknown", None, None),
    }
    assert digest.snapshot_coverage(calendar).collect() == [(DAY - YEAR, DAY, DAY + dt.timedelta(days=1), DAY + YEAR)]


def test_export_order(spark):
    rows = [title(1, -1), title(2, 5, rating=1.0), title(3, 5, rating=3.0), title(4), title(5, 2), title(6, 5, rating=3.0, name="A"),
            title(7, 5), title(8, -9), title(9, 5, rating=3.0, name=None), title(10, 5, rating=3.0, name="A")]
    export = ranking.calendar_export(models.release_calendar(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS)))
    numbered = sorted((r["export_position"], r["game_id"]) for r in export.collect())
    assert numbered == list(enumerate([5, 6, 10, 3, 9, 2, 7, 8, 1, 4], 1))


def test_window_table_and_standouts(spark):
    rows = [title(1, 0, rating=4.0, metacritic=1), title(2, -3, rating=4.0, metacritic=99), title(3, -31, rating=4.5), title(4, -30, rating=0.0),
            title(5, 30, added=1500, rating=1.0), title(6, 30, added=1500, rating=2.0), title(7, 31, added=None), title(8), title(9, 366)]
    calendar = models.release_calendar(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS))
    columns = ["window", "titles", "rated_titles", "avg_rating", "standout", "standout_metric"]
    assert [tuple(r[c] for c in columns) for r in digest.window_summary(calendar).collect()] == [
        ("Last 30 days", 3, 2, 4.0, "Game 1", "rating 4"),
        ("Last 90 days", 4, 3, 4.17, "Game 3", "rating 4.5"),
        ("Next 30 days", 2, 2, 1.5, "Game 6", "added 1,500"),
        ("Next 90 days", 3, 2, 1.5, "Game 6", "added 1,500"),
        ("Days 91-365 ahead", 0, 0, None, "n/a", "n/a"),
    ]
    assert [r["game_id"] for r in ranking.standout_title(calendar).collect()] == [1, 3, 6, 6, None]


def test_standouts_of_equal_values_without_sorting_all_rows(spark):
    games = [title(1, 5, added=7, name="B"), title(2, 6, added=7, name="A"), title(3, 6, added=None), title(4, 200, name="D"), title(5, 201, name="C"),
             title(6, -5, rating=None, name="E"), title(7, -6, rating=4.0, name="F"), title(8, -7, rating=4.0, name="G"), title(9, -40, rating=5.0, name="H")]
    calendar = models.release_calendar(spark.createDataFrame(games, schemas.GAME_SNAPSHOTS))
    found = digest.window_summary_by_date(calendar)
    assert [r["standout"] for r in found.sort("window_order").collect()] == ["F", "H", "B", "B", "D"]
    counted = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "partial_count(1)" in line]
    assert counted and not [line for line in counted if "SortAggregate" in line]


def test_segments_keep_the_nearest_releases(spark):
    days = [0, -1, -365, -366, 1, 365, 366, 2, 2]
    games = spark.createDataFrame([title(i, d) for i, d in enumerate(days)] + [title(99)], schemas.GAME_SNAPSHOTS)
    found = ranking.segment_records(games, page_size=2, max_pages=2).collect()
    assert sorted((r["segment"], r["position"], r["page_number"], r["game_id"]) for r in found) == [
        ("recent", 1, 1, 0), ("recent", 2, 1, 1), ("recent", 3, 2, 2),
        ("upcoming", 1, 1, 4), ("upcoming", 2, 1, 7), ("upcoming", 3, 2, 8), ("upcoming", 4, 2, 5),
    ]


def test_windows_and_empty_fetches_of_landed_dates(spark, tmp_path):
    window = P.snapshot_window(spark.createDataFrame([(DAY,)], "snapshot_date date")).first()
    assert tuple(window)[1:] == (DAY - YEAR, DAY, DAY + dt.timedelta(days=1), DAY + YEAR, DAY - YEAR, DAY + YEAR)
    bodies = {1: '{"results": [{"id": 1}], "next": null}', 2: '{"results": []}'}
    rows = [(i, DAY + dt.timedelta(days=i), 1, "recent", 1, "f", None, body) for i, body in bodies.items()]
    spark.createDataFrame(rows, schemas.CATALOG_PAGES).write.parquet(f"{tmp_path}/catalog_pages.parquet")
    assert sorted((r["records"], r["is_empty"]) for r in page_jobs.check_non_empty(spark, str(tmp_path)).collect()) == [(0, True), (1, False)]


# -- the releases ahead, and what history says of them --------------------------------------


def test_outlook_counts_a_title_once_per_member(latest):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in outlook.release_outlook(latest).collect()}
    november = dt.date(2026, 11, 1)
    assert found[november, "platform", "PC"] == (1, 1, 4.5, 10)
    assert found[dt.date(2026, 12, 1), "store", "Shop"] == (1, 0, None, 50)
    assert found[dt.date(2026, 12, 1), "genre", " "] == (1, 0, None, 50)
    assert sum(v[0] for k, v in found.items() if k[1] == "all") == 4


def test_duplicates_ignore_spelling_but_not_accents(spark):
    names = ["Star-Fall II", "star fall Ⅱ", "STARFALLII!", "Stár Fall II", "Unknown title", "unknown TITLE", "!?", "?!", None, None]
    rows = [title(i, 5, name=n, added=[None, 3, 3][i % 3]) for i, n in enumerate(names)] + [title(20, 6, name=names[0]), title(21, name="X"), title(22, name="x")]
    found = outlook.duplicate_titles(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [
        *((i, names[i], DAY + dt.timedelta(days=5), 3, 1) for i in range(3)), (21, "X", None, 2, 21), (22, "x", None, 2, 21),
    ]


def test_rivals_are_mutual_and_counted_once(spark):
    both = {"platforms_json": platforms("PC", "Amiga"), "genres_json": genres("Action", "Puzzle")}
    rows = [title(1, 10, added=5, **both), title(2, 10, added=9, **both), title(3, 17, added=None, platforms_json=platforms("PC"), genres_json=genres("Puzzle")),
            title(4, 18, added=99, **both), title(5, 10, added=99, platforms_json=platforms("PC")), title(6, 90, **both), title(7, 97, **both), title(8, 0, **both)]
    found = outlook.release_clashes(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS))
    assert _by_id(found, "rivals", "strongest_rival") == {1: (2, 2), 2: (2, 1), 3: (3, 4), 4: (1, 3), 5: (0, None), 6: (1, 7)}


def test_rivals_of_busy_days_are_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(outlook, "GROUP_ROWS", 100)
    lists = [["PC"], ["Amiga", "PC"], ["Amiga"], ["C64"], []]
    made = [(i, 1 + i % 101, lists[i % 5], [["Action"], ["Puzzle", "Action"], ["Rare"]][i % 7 % 3], (i * 37 % 50) or None) for i in range(700)]
    rows = [title(i, day, added=added, platforms_json=platforms(*p), genres_json=genres(*g)) for i, day, p, g, added in made]
    expected = {}
    for i, day, p, g, _ in made:
        rivals = [(-(o[4] or -1), o[0]) for o in made if o[0] != i and abs(o[1] - day) <= 7 and {*o[2]} & {*p} and {*o[3]} & {*g}]
        if day <= 90:
            expected[i] = (len(rivals), min(rivals)[1] if rivals else None)
    assert _by_id(outlook.release_clashes(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS)), "rivals", "strongest_rival") == expected


def test_gaps_count_loaded_dates_only(spark):
    weeks = [dt.date(2026, 1, 5) + dt.timedelta(weeks=n) for n in (0, 1, 3, 4, 5)]
    seen = {1: [0, 1, 2, 3, 4], 2: [0, 3], 3: [1, 2], 4: [4]}
    rows = [title(i, -360, date=weeks[n]) for i, own in seen.items() for n in own]
    found = history.missing_titles(spark.createDataFrame(rows, schemas.GAME_SNAPSHOTS)).collect()
    columns = ["game_id", "missing_from", "last_seen", "returned", "snapshots_missed", "aged_out"]
    assert sorted((tuple(r[c] for c in columns) for r in found), key=lambda r: r[:2]) == [
        (2, weeks[1], weeks[0], weeks[3], 2, True), (2, weeks[4], weeks[3], None, 1, True), (3, weeks[3], weeks[2], None, 2, True),
    ]


def test_slips_are_learned_from_settled_dates_alone(spark):
    start, rows = dt.date(2026, 1, 5), []
    for game_id in range(400):
        # Titles announced far ahead slip in half of the cases, near ones never.
        far, slips_again = game_id % 2, game_id % 4 == 1
        due = start + dt.timedelta(days=80 if far else 5)
        rows.append((start, game_id, due))
        rows.append((due, game_id, due + dt.timedelta(days=9 * slips_again)))
    as_of = start + dt.timedelta(days=100)
    rows += [(as_of, 1000, as_of + dt.timedelta(days=5)), (as_of, 1001, as_of + dt.timedelta(days=80)), (as_of, 1002, as_of + dt.timedelta(days=91))]
    known = spark.createDataFrame(rows, "snapshot_date date, game_id long, released date")
    risk = _by_id(slips.slip_risk(known, as_of), "miss_risk")
    assert set(risk) == {1000, 1001} and risk[1000] < 0.1 and 0.4 < risk[1001] < 0.6
    # What comes later changes nothing.
    later = known.union(spark.createDataFrame([(as_of + dt.timedelta(days=30), 1000, None)], known.schema))
    assert _by_id(slips.slip_risk(later, as_of), "miss_risk") == risk
    nothing = slips.slip_risk(known.where("game_id >= 1000"), as_of)
    assert {r["miss_risk"] for r in nothing.collect()} == {None}
