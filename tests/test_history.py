"""Release-date changes across snapshots, against a plain-Python walk over a built history."""

from __future__ import annotations

import datetime as dt

from marquee.operators import snapshot as S

D = [dt.date(2026, 9, 1) + dt.timedelta(days=i) for i in range(6)]
R = dt.date(2026, 12, 1)

# Made-up history: (snapshot_date, game_id, name, released); copies and gaps included.
HISTORY = [
    (D[0], 1, "A", R),
    (D[1], 1, "A", R),
    (D[1], 1, "A", R),  # an exact copy
    (D[2], 1, "A", R + dt.timedelta(days=14)),
    (D[4], 1, "A", R + dt.timedelta(days=7)),  # absent on D[3]
    (D[5], 1, "A", None),
    (D[0], 2, None, None),
    (D[2], 2, None, R),
    (D[3], 2, None, R),
    (D[0], 3, "C", R),
]


def brute_force():
    rows = sorted(set(HISTORY), key=lambda r: (r[1], r[0]))
    out = []
    for prev, cur in zip(rows, rows[1:]):
        if prev[1] != cur[1] or prev[3] == cur[3]:
            continue
        days = (cur[3] - prev[3]).days if cur[3] and prev[3] else None
        kind = "undated" if cur[3] is None else "dated" if prev[3] is None else "later" if days > 0 else "earlier"
        out.append((cur[1], cur[0], prev[0], cur[2], prev[3], cur[3], days, kind))
    return sorted(out, key=repr)


def test_release_date_changes(spark):
    raw = spark.createDataFrame(HISTORY, "snapshot_date date, game_id long, name string, released date")
    got = sorted((tuple(r) for r in S.release_date_changes(raw).collect()), key=repr)
    assert got == brute_force()
    assert {r[-1] for r in got} == {"later", "earlier", "undated", "dated"}


def test_added_momentum(spark):
    from marquee.operators import ranking as Rk

    snap = [dt.date(2026, 10, 1), dt.date(2026, 10, 8)]
    due = dt.date(2026, 10, 20)
    # Made-up titles: (snapshot_date, game_id, name, released, added); copies, nulls and ties included.
    rows = [
        (snap[0], 1, "A", due, 100), (snap[1], 1, "A", due, 150),
        (snap[0], 2, "B", due, 10), (snap[1], 2, "B", due, 60), (snap[1], 2, "B", due, 60),
        (snap[0], 3, None, due, 5), (snap[1], 3, None, due, 55),
        (snap[0], 4, "D", due, None), (snap[1], 4, "D", due, 999),
        (snap[1], 5, "E", due, 500),
        (snap[0], 6, "F", dt.date(2027, 6, 1), 1), (snap[1], 6, "F", dt.date(2027, 6, 1), 900),
    ]
    raw = spark.createDataFrame(rows, "snapshot_date date, game_id long, name string, released date, added int")
    got = [(r.game_id, r.rank_in_group, r.added_gain) for r in Rk.added_momentum(raw, k=2).orderBy("rank_in_group").collect()]
    # Gains of 50 for A, B and the unnamed title; A has more adds, then B before the null name.
    assert got == [(1, 1, 50), (2, 2, 50)]
    everything = Rk.added_momentum(raw, k=10).collect()
    assert sorted(r.game_id for r in everything) == [1, 2, 3]


def test_snapshot_changes(spark):
    # Made-up history: (snapshot_date, game_id, name, released, added, rating); copies and nulls included.
    rows = [
        (D[0], 1, "A", R, 10, 4.0),
        (D[1], 1, "A", R, 10, 4.0),
        (D[1], 1, "A", R, 10, 4.0),
        (D[2], 1, "A", R, 15, 4.5),
        (D[3], 1, "A", None, None, 4.5),
        (D[0], 2, "B", None, None, None),
        (D[1], 2, "B", None, None, None),
    ]
    raw = spark.createDataFrame(
        [(d, g, n, r, a, rt, None, None) for d, g, n, r, a, rt in rows],
        "snapshot_date date, game_id long, name string, released date, added int, rating double, "
        "ratings_count int, metacritic int",
    )
    got = sorted(
        (r.game_id, r.snapshot_date, r.previous_snapshot_date, r.added_change, r.rating_change, r.changed_fields)
        for r in S.snapshot_changes(raw).collect()
    )
    assert got == [
        (1, D[2], D[1], 5, 0.5, "added,rating"),
        (1, D[3], D[2], None, 0.0, "added,released"),
    ]
