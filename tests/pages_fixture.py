"""Hand-built landed pages covering every stop rule and record quirk.

All titles, ids and bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from marquee import schemas

D1 = dt.date(2026, 11, 1)
D2 = dt.date(2026, 11, 2)
D3 = dt.date(2026, 11, 3)
D4 = dt.date(2026, 11, 4)
T0 = dt.datetime(2026, 11, 5, 6, 0)


def record(i, **extra):
    rec = {
        "id": i,
        "slug": f"game-{i}",
        "name": f"Game {i}",
        "released": "2026-12-01",
        "tba": False,
        "updated": "2026-10-01T10:00:00",
        "rating": 4.25,
        "ratings_count": 10,
        "metacritic": 80,
        "added": 100 + i,
        "platforms": [{"platform": {"id": 4, "name": "PC", "slug": "pc"}}],
        "genres": [{"id": 1, "name": "Action", "slug": "action"}],
        "stores": [],
        "esrb_rating": {"id": 4, "name": "Mature", "slug": "mature"},
        "background_image": None,
        "tags": [{"id": 9}],
    }
    rec.update(extra)
    return rec


def body(records, has_next=True, next_value=None):
    nxt = next_value if next_value is not None else ("https://api.example/games?page=n" if has_next else None)
    return json.dumps({"count": 99, "next": nxt, "previous": None, "results": records})


class Pages:
    def __init__(self):
        self.rows = []

    def add(self, date, shard, segment, page, text, minutes=0):
        pid = len(self.rows) + 1
        name = f"{date}/shard={shard}/{segment}_page_{page}.json"
        self.rows.append((pid, date, shard, segment, page, name, T0 + dt.timedelta(minutes=minutes), text))


def build() -> list[tuple]:
    p = Pages()
    # D1 shard 1 recent: four linked pages, only three are read.
    for n in range(1, 5):
        p.add(D1, 1, "recent", n, body([record(100 + n)]))
    # D1 shard 1 upcoming: page 1 says there is no next page; page 2 landed anyway.
    p.add(D1, 1, "upcoming", 1, body([record(201), record(202, id="202")], has_next=False))
    p.add(D1, 1, "upcoming", 2, body([record(203)]))
    # D1 shard 2 recent: a gap after page 1 (page 3 without page 2); next is empty text on page 3.
    p.add(D1, 2, "recent", 1, body([record(301, name=None, rating="3.5", added="7")]))
    p.add(D1, 2, "recent", 3, body([record(303)], next_value=""))
    # D1 shard 2 upcoming: page 1 landed twice (the later copy counts), page 2 has no results.
    p.add(D1, 2, "upcoming", 1, body([record(401)]))
    p.add(D1, 2, "upcoming", 1, body([record(402)]), minutes=30)
    p.add(D1, 2, "upcoming", 2, json.dumps({"count": 0, "next": "x", "previous": None}))
    p.add(D1, 2, "upcoming", 3, body([record(403)]))
    # D2: a reached truncated page after a good one.
    p.add(D2, 1, "recent", 1, body([record(501)]))
    p.add(D2, 1, "recent", 2, body([record(502)])[:40])
    # D3: nothing but empty pages and an HTML error page on page 2 (never reached).
    p.add(D3, 1, "recent", 1, body([], has_next=True))
    p.add(D3, 1, "upcoming", 2, "<html><body>502 Bad Gateway</body></html>")
    # D4: a bad release date, a record without an id and a game id on two pages.
    p.add(D4, 1, "recent", 1, body([record(601, released="03/01/2026"), record(602)]))
    p.add(D4, 1, "recent", 2, body([record(602), {"name": "No id"}], has_next=False))
    return p.rows


def pages_frame(spark):
    return spark.createDataFrame(build(), schemas.CATALOG_PAGES)
