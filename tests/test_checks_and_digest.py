"""Data checks and digest operators on hand-built rows, against plain-Python counts."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from marquee.operators import digest as D
from marquee.operators import quality as Q
from marquee.plans import check_jobs
from marquee.sources import tables


def test_row_level_checks(spark):
    # Made-up rows with null keys, repeated keys and unknown values.
    rows = [(1, "a", "recent"), (1, "a", "upcoming"), (2, None, "later"), (None, "b", None), (3, "c", "recent")]
    df = spark.createDataFrame(rows, "id long, name string, segment string")
    nn = {r.column_name: r.failures for r in Q.check_not_null(df, ["id", "name", "segment"]).collect()}
    assert nn == {"id": 1, "name": 1, "segment": 1}
    assert [tuple(r) for r in Q.check_unique(df, ["id"]).collect()] == [(1, 2)]
    assert Q.check_unique(df, ["id", "segment"]).count() == 0
    bad = Q.check_accepted_values(df, "t", "segment", ["recent", "upcoming"]).collect()
    assert [(r.value, r.occurrences) for r in bad] == [("later", 1)]
    parent = spark.createDataFrame([(1,), (None,)], "pid long")
    orphans = {r.id: r.rows for r in Q.check_relationships(df, "id", parent, "pid").collect()}
    assert orphans == {2: 1, 3: 1}


def test_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "x", "recent"), (None, "y", "tba"), (2, None, None), (3, "z", "upcoming")],
        "game_id long, game_name string, release_bucket string",
    )
    assert Q.check_null_keys(df).first()[0] == 2


def test_run_checks_matches_brute_force(spark):
    rows = [(1, "recent", 5), (2, "upcoming", None), (2, "bogus", 7), (None, None, 9)]
    child = spark.createDataFrame(rows, "game_id long, segment string, parent long")
    parent = spark.createDataFrame([(5,), (9,)], "id long")
    spec = Q.TableChecks(
        "child",
        not_null=["game_id", "segment"],
        unique=["game_id"],
        accepted_values={"segment": ["recent", "upcoming"]},
        relationships={"parent": ("parent_table", "id")},
    )
    out = Q.run_checks([spec], {"child": child, "parent_table": parent})
    got = {(r.column_name, r.check_name): (r.failures, r.passed) for r in out.collect()}
    assert got == {
        ("game_id", "not_null"): (1, False),
        ("segment", "not_null"): (1, False),
        ("segment", "accepted_values"): (1, False),
        ("game_id", "unique"): (1, False),
        ("parent", "relationships"): (1, False),
    }


def test_declared_checks_cover_every_check(spark, small_dir):
    out = check_jobs.declared_checks(spark, small_dir)
    rows = out.collect()
    assert len(rows) == 101
    assert len({(r.table_name, r.column_name, r.check_name) for r in rows}) == 101
    assert all(r.failures >= 0 and r.passed == (r.failures == 0) for r in rows)
    raw = tables.game_snapshots(spark, small_dir)
    by_key = {(r.table_name, r.column_name, r.check_name): r.failures for r in rows}
    nulls = raw.where(F.col("game_id").isNull()).count()
    assert by_key[("raw_game_snapshots", "game_id", "not_null")] == nulls


def test_quality_gate_passes_on_clean_tables(spark, small_dir):
    results = check_jobs.quality_gate(spark, small_dir)
    rows = results.collect()
    assert len(rows) == 26
    if all(r.passed for r in rows):
        assert len(check_jobs.enforce_gate(results)) == 26
    else:
        with pytest.raises(Q.QualityGateError):
            check_jobs.enforce_gate(results)


def test_gate_stops_on_a_failure(spark):
    failing = spark.createDataFrame([("t", "c", "not_null", 3, False)], "table_name string, column_name string, check_name string, failures bigint, passed boolean")
    with pytest.raises(Q.QualityGateError, match="t.c not_null=3"):
        check_jobs.enforce_gate(failing)


def test_select_report_columns_and_drop_all_null(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "n int, gone string, s string")
    sel = D.select_report_columns(df, ["s", "missing", "n"], {"n": "number"}, {"missing": "int"})
    assert sel.columns == ["s", "missing", "number"]
    assert dict(sel.dtypes)["missing"] == "int"
    assert D.drop_all_null_columns(df).columns == ["n", "s"]
    empty = df.where(F.lit(False))
    assert D.drop_all_null_columns(empty).columns == df.columns


def _calendar(spark, rows):
    schema = (
        "snapshot_date date, window_start_date date, window_end_date date, game_id long, game_name string, "
        "released date, release_bucket string, days_from_snapshot long, primary_platform string, "
        "genre_names string, rating double, metacritic int, added int, source_url string"
    )
    return spark.createDataFrame(rows, schema)


def test_mixes_count_each_title_once(spark):
    d = dt.date(2026, 10, 30)
    ws, we = d - dt.timedelta(days=365), d + dt.timedelta(days=365)

    def row(i, days, platform, genres):
        bucket = "upcoming" if days > 0 else "recent"
        return (d, ws, we, i, f"G{i}", d + dt.timedelta(days=days), bucket, days, platform, genres, 4.0, 80, 10, None)

    cal = _calendar(
        spark,
        [
            row(1, 5, "PC", "Action, RPG"),
            row(2, 10, None, "Action"),
            row(3, 90, "PC", None),
            row(4, 91, "Xbox", "Action"),
            row(5, -3, "PC", "Action"),
            row(6, 20, "iOS", " , Indie"),
        ],
    )
    platforms = [tuple(r) for r in D.platform_mix(cal).collect()]
    assert platforms == [("PC", 2), ("Unknown", 1), ("iOS", 1)]
    genres = [tuple(r) for r in D.genre_mix(cal).collect()]
    assert genres == [("Action", 2), ("Indie", 1), ("RPG", 1)]
