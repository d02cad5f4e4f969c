"""The whole-table queries: folds, coverage of every document, and figures recomputed from the texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import pytest

from marquee.llm import queries

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_classifiers_score_every_document_and_mark_the_held_out(spark, small_dir, documents):
    for query, folds, held_out in ((queries.toxicity_scores, 3, 1), (queries.quality_scores, 4, 2)):
        rows = query(spark, small_dir).collect()
        assert sorted(r["doc_id"] for r in rows) == sorted(documents)
        for r in rows:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == held_out)
            assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_mix_keeps_to_its_targets(spark, small_dir, documents):
    rows = queries.mix_sources(spark, small_dir).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in documents.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    by_source = defaultdict(list)
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source[documents[r["doc_id"]]["source"]].append(r)
    for own in by_source.values():
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
        # No piece is smaller than a document.
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sum(own[0]["target"] for own in by_source.values()) == pytest.approx(sum(sizes.values()))


def test_equal_texts_are_near_duplicates(spark, small_dir, documents):
    classes = {r["doc_id"]: r["class_id"] for r in queries.near_duplicates(spark, small_dir).collect()}
    assert sorted(classes) == sorted(documents)
    by_text = defaultdict(set)
    for i, d in documents.items():
        if len((d["text"] or "").split()) >= 5:
            by_text[d["text"]].add(classes[i])
    assert {len(found) for found in by_text.values()} == {1}


@needs_vocabulary
def test_token_queries_agree(spark, small_dir, documents):
    counted = {r["doc_id"]: r for r in queries.token_lengths(spark, small_dir).collect()}
    stored = {r["doc_id"]: r for r in queries.stored_tokens(spark, small_dir).collect()}
    assert set(counted) == set(stored) == set(documents)
    start = 0
    for i in sorted(documents):
        assert stored[i]["start"] == start and stored[i]["n_tokens"] == counted[i]["n_tokens"] + 1
        assert counted[i]["n_bytes"] == len((documents[i]["text"] or "").encode())
        start += stored[i]["n_tokens"]


def test_benchmark_passages_find_their_documents(spark, small_dir, documents):
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()}
    best = defaultdict(list)
    for r in queries.ranked_documents(spark, small_dir).sort("item_id", "rank").collect():
        best[r["item_id"]].append(r["doc_id"])
    assert all(len(found) == len(set(found)) <= 20 for found in best.values())
    for item, text in items.items():
        holders = {i for i, d in documents.items() if text in (d["text"] or "")}
        assert len(holders) > 20 or holders <= set(best[item])
