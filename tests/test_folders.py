"""Recorded page folders: what is a page, unreadable numbers, and loads that stand alone.

All page texts are made up for these tests.
"""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import ingest
from marquee.plans import warehouse as W
from marquee.sources import pages as P

from pages_fixture import D1, D2, Pages, body, record

NUMBERS = {
    "": False, "n/a": False, "4,35": False, "1.2k": False, "NaN": False, "0x1f": False, "1 2": False, "٥": False,
    "7": True, " 7\t": True, " 7": True, "+7": True, "-7": True, 7: True, 7.5: True, None: True,
    True: False, (7,): False,
}


def _files(spark, folders):
    rows = [(date, number, name, text) for (date, number), files in folders.items() for name, text in files.items()]
    return spark.createDataFrame(rows, schemas.PAGE_FOLDERS)


def _warehouse(spark) -> W.Warehouse:
    return W.Warehouse(tempfile.mkdtemp(prefix="wh-", dir=spark.sparkContext.getCheckpointDir().removeprefix("file:")))


def test_record_fields_are_read_once(spark):
    pages = Pages()
    pages.add(D1, 1, "recent", 1, body([record(1)], has_next=False))
    pages = spark.createDataFrame(pages.rows, schemas.CATALOG_PAGES)
    shaped = P.shape_records(P.with_record_checks(P.reached_records(pages, P.bound_pages(pages))), P.run_id_for("t", "snapshot_date"))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = shaped._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert {key: plan.count(f"$.{key},") for key in P.FIELDS} == dict.fromkeys(P.FIELDS, 1)


def test_texts_of_records(spark):
    texts = {
        '{"next": {"results": [3]}, "results": [ {"id": 1.50} , null, "a", [1, 2]]}': ['{"id":1.5}', None, "a", "[1,2]"],
        '{"results": "[{\\"id\\": 7}]"}': ['{"id":7}'],
        '{"results": [{"id": 1}], "results": [{"id": 2}]}': ['{"id":2}'],
        '{"results": {"id": 1}}': None,
        "{}": None,
    }
    pages = spark.createDataFrame([(text,) for text in texts], "body string")
    assert {r[0]: r[1] for r in pages.select("body", P.record_texts(F.col("body"))).collect()} == texts


def test_which_numbers_are_readable(spark):
    odd = list(NUMBERS)
    records = [record(i, added=value, rating=value) for i, value in enumerate(odd)] + [record(90, rating="4.25"), record(91, added="4.25")]
    pages = Pages()
    pages.add(D1, 1, "recent", 1, body(records, has_next=False))
    pages = spark.createDataFrame(pages.rows, schemas.CATALOG_PAGES)
    checked = P.with_record_checks(P.reached_records(pages, P.bound_pages(pages)))
    found = {(r["record_number"], r["field"]): (r["game_id"], r["value_text"]) for r in P.unreadable_numbers(checked).collect()}
    text = lambda value: value if isinstance(value, str) else json.dumps(value)
    expected = {(i + 1, f): (i, text(v)) for i, v in enumerate(odd) if not NUMBERS[v] for f in ("added", "rating")}
    assert found == expected | {(len(odd) + 2, "added"): (91, "4.25")}
    shaped = {r["game_id"]: r for r in P.shape_records(checked, P.run_id_for("t", "snapshot_date")).collect()}
    sevens = [i for i, value in enumerate(odd) if NUMBERS[value] and isinstance(value, str) and "-" not in value]
    assert {(shaped[i]["added"], shaped[i]["rating"]) for i in sevens} == {(7, 7.0)}
    assert all(shaped[i]["added"] is None for i, value in enumerate(odd) if not NUMBERS[value])


def _recorded():
    page = lambda *records, **more: body(list(records), **{"has_next": False, **more})
    return {
        # Files that are no pages, bodies over several lines, and a second page.
        (D1, 1): {
            "recent_page_1.json": json.dumps(json.loads(page(record(1), record(2), has_next=True)), indent=2),
            "recent_page_2.json": page(record(3)),
            "recent_page_2.json.bak": page(record(4)),
            "upcoming_page_01.json": page(record(5)),
            "old_recent_page_1.json": page(record(6)),
            "recent_notes.txt": "recorded by hand",
        },
        (D1, 2): {"upcoming_page_1.json": page(record(1, added="1,204"))},
        (D1, 3): {"recent_page_2.json": page(record(1)), "upcoming_page_1.json": page()},
        (D2, 1): {"recent_page_1.json": page(record(1), has_next=True), "recent_page_2.json": page(record(2))[:50]},
        (D2, 2): {"recent_page_1.json": page(record(1)), "upcoming_page_1.json": page(record(1, id="1"))},
        (D2, 3): {"readme.txt": "no pages here"},
        (D2, 4): {"upcoming_page_1.json": page(record(1), record(7))},
    }


def test_each_folder_loads_alone(spark):
    wh = _warehouse(spark)
    result = ingest.ingest_pages(P.folder_pages(_files(spark, _recorded())), wh, load=ingest.BY_FOLDER)
    columns = ["failure", "rows_loaded", "pages_fetched", "segments_fetched"]
    found = {(r["snapshot_date"], r["shard_id"]): tuple(r[c] for c in columns) for r in result.summary.collect()}
    assert found == {
        (D1, 1): (None, 3, 2, 1),
        (D1, 2): ("bad_record", 0, 0, 0),
        (D1, 3): ("empty_fetch", 0, 0, 0),
        (D2, 1): ("corrupt_page", 0, 0, 0),
        (D2, 2): ("duplicate_key", 0, 0, 0),
        (D2, 3): ("empty_fetch", 0, 0, 0),
        (D2, 4): (None, 2, 1, 1),
    }
    written = lambda: sorted((r["snapshot_date"], r["shard_id"], r["game_id"]) for r in W.read_folder_snapshots(spark, wh).collect())
    first = [(D1, 1, 1), (D1, 1, 2), (D1, 1, 3), (D2, 4, 1), (D2, 4, 7)]
    assert written() == first
    runs = W.read_ledger(spark, wh).where("status = 'succeeded'").select("run_id").distinct().count()
    assert runs == 2

    # A folder recorded again replaces its own rows; one that now fails keeps them.
    again = {(D1, 1): {"recent_page_1.json": body([record(9)], has_next=False)}, (D2, 4): {"recent_page_1.json": "{"}}
    ingest.ingest_pages(P.folder_pages(_files(spark, again)), wh, load=ingest.BY_FOLDER)
    assert written() == [(D1, 1, 9), (D2, 4, 1), (D2, 4, 7)]


def test_files_are_read_from_the_folder_itself(spark, tmp_path):
    files = _recorded()[D1, 1]
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "recent_page_3.json").write_text(body([record(8)]))
    read = P.folder_files(spark, str(tmp_path), D1, 1)
    assert sorted(map(tuple, read.collect())) == sorted((D1, 1, name, text) for name, text in files.items())


def test_catalog_loads_trace_numbers_and_keep_corrupt_pages(spark):
    pages, wh = Pages(), _warehouse(spark)
    pages.add(D1, 1, "recent", 1, body([record(1), record(2, metacritic="tbd")], has_next=False))
    pages.add(D2, 1, "recent", 1, "<html>502</html>")
    result = ingest.ingest_pages(spark.createDataFrame(pages.rows, schemas.CATALOG_PAGES), wh)
    kept = lambda name: spark.read.parquet(f"{wh.quarantine(result.token)}/{name}").collect()
    assert [(r["snapshot_date"], r["record_number"], r["field"], r["game_id"], r["value_text"]) for r in kept("numbers")] == [
        (D1, 2, "metacritic", 2, "tbd")
    ]
    assert [(r["snapshot_date"], r["body"]) for r in kept("pages")] == [(D2, "<html>502</html>")]
    assert W.read_snapshots(spark, wh).where("game_id = 2 AND metacritic IS NULL").count() == 1


def test_next_must_be_text(spark):
    pages = Pages()
    for n, value in enumerate([5, False, {}, [], "", None, "more"]):
        pages.add(D1, n, "recent", 1, json.dumps({"results": [record(1)], "next": value}))
    found = P.read_json_pages(spark.createDataFrame(pages.rows, schemas.CATALOG_PAGES)).sort("shard_id")
    assert [r["has_next"] for r in found.collect()] == [False] * 6 + [True]
