"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import aggregates as A
from marquee.functions import json as J
from marquee.functions import values as V


def test_display_value(spark):
    df = spark.createDataFrame(
        [
            (12480, 4.5, 3.0, dt.date(2026, 11, 2), dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 2, 8, 5, 1), True),
            (None, None, 1234567.0, None, None, None, False),
            (-7, 2.675, 0.1, dt.date(2026, 1, 1), None, None, None),
        ],
        "i int, d double, w double, day date, mid timestamp_ntz, ts timestamp_ntz, b boolean",
    )
    out = df.select(*[V.display_value(f.name, f.dataType).alias(f.name) for f in df.schema.fields]).collect()
    assert tuple(out[0]) == ("12,480", "4.5", "3", "2026-11-02", "2026-11-02", "2026-11-02 08:05:01", "True")
    assert tuple(out[1]) == ("n/a", "n/a", "1,234,567", "n/a", "n/a", "n/a", "False")
    # 2.675 is 2.67499999... as a double, so it rounds down.
    assert tuple(out[2])[:4] == ("-7", "2.67", "0.1", "2026-01-01")


def test_split_labels_strips_unicode_space_and_drops_empties(spark):
    df = spark.createDataFrame([("Action,  RPG , ,Indie　",), ("",), (None,), (" , ",)], "s string")
    out = [r[0] for r in df.select(V.split_labels("s")).collect()]
    assert out[0] == ["Action", "RPG", "Indie"]
    assert out[1] == [] and out[3] == []
    assert out[2] is None or out[2] == []


def test_release_bucket_and_offsets(spark):
    snap = dt.date(2026, 10, 30)
    df = spark.createDataFrame(
        [(snap, dt.date(2026, 10, 30)), (snap, dt.date(2026, 10, 31)), (snap, None), (snap, dt.date(2025, 2, 28))],
        "s date, r date",
    )
    out = df.select(
        V.release_bucket("s", "r").alias("b"), V.day_offset("s", "r").alias("o"), V.release_month("r").alias("m")
    ).collect()
    assert [r.b for r in out] == ["recent", "upcoming", "tba", "recent"]
    assert [r.o for r in out] == [0, 1, None, -609]
    assert out[3].m == dt.date(2025, 2, 1) and out[2].m is None


def test_iso_date_or_null(spark):
    df = spark.createDataFrame([("2026-02-03",), ("02/03/2026",), ("",), (None,), ("2026-13-01",)], "s string")
    assert [r[0] for r in df.select(V.iso_date_or_null("s")).collect()] == [dt.date(2026, 2, 3), None, None, None, None]


def test_strict_timestamp_parses_and_fails_loudly(spark):
    ok = spark.createDataFrame([("2026-10-01T12:30:00",), ("2026-10-01T12:30:00.250000",), (None,)], "s string")
    got = [r[0] for r in ok.select(V.strict_timestamp("s")).collect()]
    assert got == [dt.datetime(2026, 10, 1, 12, 30), dt.datetime(2026, 10, 1, 12, 30, 0, 250000), None]
    bad = spark.createDataFrame([("yesterday",)], "s string")
    with pytest.raises(Exception, match="unparsable"):
        bad.select(V.strict_timestamp("s")).collect()


def test_null_defaults(spark):
    df = spark.createDataFrame([("", None, None), (" ", True, "[1]")], "s string, b boolean, j string")
    out = df.select(V.empty_as_null("s"), V.false_if_null("b"), V.empty_array_if_null("j")).collect()
    assert tuple(out[0]) == (None, False, "[]")
    assert tuple(out[1]) == (" ", True, "[1]")


def test_source_url(spark):
    df = spark.createDataFrame([("half-life",), ("",), (None,), ("a%20b",)], "s string")
    got = [r[0] for r in df.select(V.source_url("s", "https://x/")).collect()]
    assert got == ["https://x/half-life", "https://x/", None, "https://x/a%20b"]


def test_platform_and_genre_names(spark):
    platforms = (
        '[{"platform":{"id":4,"name":"PC","slug":"pc"}},{"platform":{"id":4,"name":"PC","slug":"pc"}},'
        '{"platform":{"id":1,"name":"","slug":""}},{"platform":{"id":2,"name":"Xbox One"}},{"platform":null}]'
    )
    genres = '[{"id":10,"name":"Strategy"},{"id":3,"name":" "},{"id":5,"name":"Action, Adventure"},{"id":6}]'
    df = spark.createDataFrame([(platforms, genres), (None, "[]"), ("[]", None)], "p string, g string")
    out = df.select(
        J.join_names(J.platform_names("p")).alias("p"), J.join_names(J.genre_names("g")).alias("g")
    ).collect()
    assert out[0].p == "PC, Xbox One"
    assert out[0].g == " , Action, Adventure, Strategy"
    assert out[1].p is None and out[1].g is None and out[2].p is None and out[2].g is None


def test_json_extract_types(spark):
    df = spark.createDataFrame(
        [('{"id": 1, "name": "Mature", "n": "7"}',), ('{"id": null}',), ("not json",), (None,)], "j string"
    )
    out = df.select(
        J.json_extract("j", "$.id", "bigint").alias("id"),
        J.json_extract("j", "$.name").alias("name"),
        J.json_extract("j", "$.n", "int").alias("n"),
    ).collect()
    assert tuple(out[0]) == (1, "Mature", 7)
    assert all(tuple(r) == (None, None, None) for r in out[1:])


def test_canonical_json_sorts_keys_and_defaults(spark):
    df = spark.createDataFrame([('{"b": 1, "a": [true, null]}',), ("null",), (None,)], "t string")
    out = [r[0] for r in df.select(J.canonical_json(F.try_parse_json("t"), "[]")).collect()]
    assert out == ['{"a":[true,null],"b":1}', "[]", "[]"]


def test_positive_mean_and_count_partition_independent(spark):
    values = [0.0, None, 4.125, 3.5, 0.0, 2.0, None, 4.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rated = [v for v in values if v is not None and v > 0]
    for parts in (1, 3, 8):
        r = df.repartition(parts).agg(A.positive_mean("x").alias("m"), A.positive_count("x").alias("c")).first()
        assert r.c == len(rated)
        assert r.m == round(sum(rated) / len(rated), 2)
    empty = spark.createDataFrame([(0.0,), (None,)], "x double").agg(A.positive_mean("x"), A.positive_count("x"))
    assert tuple(empty.first()) == (None, 0)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (1.005,)], "x double")
    got = [r[0] for r in df.select(A.round_half_even_2(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in (0.125, 0.375, 2.675, 1.005)]


def test_sort_key_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0), (4, 2.0)], "id int, v double")
    best = df.agg(F.min_by("id", A.sort_key(A.desc_key("v"), A.asc_key("id")))).first()[0]
    assert best == 3
    worst_types = df.agg(F.max_by("id", A.sort_key(A.desc_key("v")))).first()[0]
    assert worst_types == 2


def test_labelled_metric(spark):
    df = spark.createDataFrame([(1500,), (None,)], "n int")
    got = [r[0] for r in df.select(V.labelled_metric("n", T.IntegerType(), "added ")).collect()]
    assert got == ["added 1,500", "n/a"]
