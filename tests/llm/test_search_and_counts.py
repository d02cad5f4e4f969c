"""Ranked search against scoring every document; token counts against the tokenizer itself."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_rows import ODD, frame, prose

from marquee.llm import ranked_search, token_counts
from marquee.llm.tokens import tokenizer_path

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")

QUERIES = "item_id long, text string, rank string, doc_id string"


def _terms(text: str | None) -> list[str]:
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return re.findall("[0-9A-Za-z\u0080-\U0010ffff]+", (text or "").translate(upper))


def _brute_force(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(row[0], Counter(_terms(row[1]))) for row in documents if _terms(row[1])]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    rows = []
    for item, text, *_ in queries:
        scored = []
        for doc_id, found in counted:
            score, norm = 0, 100 - 25 + 25 * sum(found.values()) * n // total
            for term in _terms(text):
                if term in found:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * norm))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, place, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)
    chance = random.Random(4)
    words = [w for i in range(40) for w in [prose(i, 1)] * (1 + 400 // (i + 1))]
    documents = [(i, " ".join(chance.choices(words, k=chance.randint(1, 60))), "en", "a") for i in range(20, 900)]
    # Ties: equal texts under many ids.
    documents += [(i, documents[5][1].upper(), "en", "a") for i in range(900, 950)] + ODD
    queries = [(i, " ".join(chance.choices(words, k=12)), "x", None) for i in range(30)]
    queries += [(50, None, None, None), (51, "", None, None), (52, "zzzz unknown", None, None), (None, words[0], None, None)]
    queries += [(53, "É\tü y one ONE one", "x", None), (54, documents[5][1], "x", None)]
    found = ranked_search.search(frame(spark, documents).repartition(5), spark.createDataFrame(queries, QUERIES), 20)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_brute_force(documents, queries, 20), key=key)


def test_accumulators_are_limited_without_loss(monkeypatch):
    """Small lists are searched again with a bound that other documents have reached."""
    chance = random.Random(9)
    documents = [(i, " ".join(chance.choices("abcdefghij", weights=range(1, 11), k=9))) for i in range(500)]
    vocabulary = {bytes([c]): i for i, c in enumerate(b"abcdefghij")}
    batch = pa.RecordBatch.from_pydict({"doc_id": [d for d, _ in documents], "text": [t for _, t in documents]})
    lists = ranked_search._Lists(list(ranked_search._postings(vocabulary)([batch])), 500, 4500)
    asked, factors = np.arange(10, dtype=np.int32), np.arange(1000, 0, -100)
    places, scores = lists.search(asked, factors, len(documents), 0)
    assert len(places) == 500
    best = np.sort(scores)[::-1][:5]
    some, own = lists.search(asked, factors, 5, 0)
    assert len(some) < 500 and sorted(own.tolist(), reverse=True)[:5] == best.tolist()
    few, own = lists.search(asked, factors, 5, int(best[-1]))
    assert len(few) <= len(some) and sorted(own.tolist(), reverse=True)[:5] == best.tolist()


def test_search_of_and_for_nothing(spark):
    queries = spark.createDataFrame([(1, "word", None, None)], QUERIES)
    assert ranked_search.search(frame(spark, []), queries).count() == 0
    nothing = ranked_search.search(frame(spark, ODD), queries.limit(0))
    assert nothing.count() == 0
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"]


SPECIAL = ["<|endoftext|>", "a<|endoftext|>b", "<|endoftext", "it's we'll 12,5 %", "a  b", "x\n\ny \n z  ", "naïve 😀 日本 語", "Ᲊ꟎ x", "!'s ''ll"]


@needs_vocabulary
def test_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = ODD + [(100 + i, text, "en", "a") for i, text in enumerate(SPECIAL)]
    counted = token_counts.add_token_counts(frame(spark, rows).withColumnRenamed("size", "n_tokens"), path, limit=4)
    found = [(r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counted.collect()]
    expected = []
    for doc_id, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 4))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert token_counts.add_token_counts(frame(spark, []), path).count() == 0


@needs_vocabulary
def test_pieces_are_cut_as_the_tokenizer_cuts_them():
    tokenizer = token_counts.counter(tokenizer_path("byte_bpe_50k.json")).tokenizer
    sure = [c for a, b in token_counts._SURE for c in map(chr, range(a, b + 1))]
    text = "".join(f"a{c}1{c}" for c in sure)
    ends = [end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
    assert [m.end() for m in token_counts.PIECES.finditer(text)] == ends


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'sl1.,aé"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_any_text_is_counted_as_encoded(texts):
    counter = token_counts.counter(tokenizer_path("byte_bpe_50k.json"))
    expected = [len(counter.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(texts).tolist() == expected
