"""Title versions, date reliability, dimensions and the load audit on hand-built rows."""

from __future__ import annotations

from datetime import date

from marquee.operators import history


def day(month: int, number: int) -> date:
    return date(2026, month, number)


def test_versions_end_only_where_values_change(spark):
    rows = [
        (1, day(1, 5), "A", None, day(3, 1), None),
        (1, day(1, 19), "A", None, day(3, 1), False),  # absent on the 12th
        (1, day(1, 19), "A", None, day(3, 1), False),  # a copy
        (1, day(1, 26), "a", None, day(3, 1), False),
        (1, day(2, 2), "A", None, day(3, 1), False),
        (2, day(1, 5), None, "", None, True),
    ]
    table = spark.createDataFrame(rows, "game_id long, snapshot_date date, name string, slug string, released date, tba boolean")
    found = sorted((r.game_id, r.version, r.name, r.valid_from, r.valid_to, r.appearances) for r in history.title_versions(table).collect())
    assert found == [
        (1, 1, "A", day(1, 5), day(1, 25), 2),
        (1, 2, "a", day(1, 26), day(2, 1), 1),
        (1, 3, "A", day(2, 2), None, 1),
        (2, 1, None, day(1, 5), None, 1),
    ]


def test_reliability_counts_titles_that_are_out(spark):
    rows = [
        (1, day(1, 1), day(1, 31)),  # lead 30, two days late
        (1, day(1, 30), day(2, 2)),  # lead 3, held
        (1, day(3, 1), day(2, 2)),
        (2, day(1, 1), day(4, 2)),  # lead 91, a day early
        (2, day(5, 1), day(4, 1)),
        (3, day(1, 1), day(1, 9)),  # never out
        (4, day(1, 1), None),
    ]
    table = spark.createDataFrame(rows, "game_id long, snapshot_date date, released date")
    found = {r.release_window: tuple(r)[1:] for r in history.release_date_reliability(table).collect()}
    assert found == {
        "Next 30 days": (2, 1, 1, 1, 0, 1.0, 1.0),
        "Next 90 days": (2, 1, 1, 1, 0, 1.0, 1.0),
        "Days 91-365 ahead": (1, 1, 0, 0, 1, -1.0, -1.0),
    }
    none = history.release_date_reliability(table.limit(0)).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0, 0, None, None)] * 3


def test_dimension_names_come_from_the_latest_named_date(spark):
    rows = [
        (1, day(1, 1), '[{"id": 7, "name": "Old"}, {"id": 8, "name": ""}]'),
        (1, day(1, 2), '[{"id": "7", "name": "B"}, {"id": 7, "name": "B"}, {"name": "no id"}]'),
        (2, day(1, 2), '[{"id": 7, "name": "A"}]'),
        (3, day(1, 3), '[{"id": 7, "name": null}]'),
        (4, day(1, 3), None),
    ]
    table = spark.createDataFrame(rows, "game_id long, snapshot_date date, genres_json string").selectExpr(
        "*", "'[{\"id\": 5, \"store\": {\"id\": 50, \"name\": \"Shop\"}}]' as stores_json", "cast(null as string) as platforms_json"
    )
    found = sorted((r.dimension, r.member_id, r.name, r.names, r.first_seen, r.last_seen, r.titles) for r in history.catalog_dimensions(table).collect())
    assert found == [
        ("genre", 7, "A", 3, day(1, 1), day(1, 3), 3),
        ("genre", 8, None, 0, day(1, 1), day(1, 1), 1),
        ("store", 50, "Shop", 1, day(1, 1), day(1, 3), 4),
    ]


def test_audit_names_the_first_finding(spark):
    runs = [
        (1, "a", day(1, 1), "running", 1, 0),
        (2, "a", day(1, 1), "succeeded", 1, 2),
        (2, "a", day(1, 1), "succeeded", 1, 2),
        (3, "b", day(1, 2), "succeeded", 1, 5),
        (4, "c", day(1, 4), "succeeded", 1, 1),
        (5, "d", day(1, 4), "succeeded", 2, 1),
        (6, "e", day(1, 5), "failed", 1, 0),
    ]
    ledger = spark.createDataFrame(runs, "log_id long, run_id string, snapshot_date date, status string, started_at int, rows_loaded int")
    rows = [(day(1, 1), "a"), (day(1, 1), "a"), (day(1, 2), "b"), (day(1, 4), "c"), (day(1, 5), "e"), (day(1, 6), "x")]
    table = spark.createDataFrame(rows, "snapshot_date date, run_id string")
    found = sorted(tuple(r) for r in history.load_audit(table, ledger).collect())
    assert found == [
        (day(1, 1), 1, 0, "a", 2, 2, "ok"),
        (day(1, 2), 1, 0, "b", 5, 1, "row_count"),
        (day(1, 3), 0, 0, None, None, 0, "missing"),
        (day(1, 4), 2, 0, "d", 1, 1, "other_run"),
        (day(1, 5), 1, 1, None, None, 1, "other_run"),
        (day(1, 6), 0, 0, None, None, 1, "unknown_run"),
    ]
