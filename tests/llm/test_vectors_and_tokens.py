"""Exact search against brute force; token ids, stores and packed sequences by round trips."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from made_rows import ODD, frame, prose

from marquee.llm import packing, token_store, vector_search
from marquee.llm.tokens import PieceEncoder, tokenizer_path

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabulary files")


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(6)
    vectors = {i: random.normal(size=8) * (100 if i % 40 == 0 else 1) for i in range(700)}
    vectors |= {700 + i: vectors[3] for i in range(9)}
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (905, [0.5, 0.5])]
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(i, v, None) for i, v in odd]
    whole = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, width string"))
    found = defaultdict(list)
    for r in vector_search.search(whole, whole.where("vec_id % 50 = 0 or vec_id = 905")).sort("query_id", "rank").collect():
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    exact = {i: np.floor(256 * v).astype(np.int64) for i, v in vectors.items()}
    expected = {
        q: [(-s, i) for s, i in sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]] for q in exact if q % 50 == 0
    }
    assert found == expected
    assert vector_search.search(whole.limit(0), whole).count() == 0


def test_copies_of_queries_are_not_broadcast(spark):
    whole = vector_search.integer_vectors(spark.createDataFrame([(i, [float(i)]) for i in range(9)], "vec_id long, embedding array<double>"))
    plan = vector_search.search(whole, whole)._jdf.queryExecution().executedPlan().toString()
    assert "slot" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "slot" in line]


def test_wavelet_matrix_answers_like_the_sequence():
    random = np.random.default_rng(3)
    for ids in (random.integers(0, 50_000, 5000), np.zeros(3, int), np.array([], int), random.integers(0, 3, 512)):
        stored = token_store.WaveletMatrix.build(ids.astype(np.uint32))
        np.testing.assert_array_equal(stored.decode(), ids)
        np.testing.assert_array_equal(stored.access(np.arange(len(ids))), ids)
        for token in {*ids[:20].tolist(), 1, 60_000}:
            np.testing.assert_array_equal(stored.occurrences(token), np.flatnonzero(ids == token))
            assert stored.count(token) == (ids == token).sum()
            assert stored.count(token, len(ids) // 2) == (ids[: len(ids) // 2] == token).sum()


def _tokenizer(name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encoded(name: str, text: str | None, end: int) -> np.ndarray:
    return np.array([*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@needs_vocabulary
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_ids_equal_direct_ones(name):
    texts = [t for _, t, *_ in ODD] + [" lead", "trail ", "a  b", "x\n y", "it's 12,5 %", "<|endoftext|> a", "naïve 😀 日本 語", "\x01 \x00"]
    # Made-up mixtures of what splits or joins pieces: contractions, digits, accents, line ends.
    random = np.random.default_rng(8)
    parts = [*"aBé'ßÀ.,\n\n  \t12½²_-İ日ª×\x85\xa0<|\\]^", "e\u0301", "'re", "end.\nThe", " word"]
    texts += ["".join(random.choice(parts, size)) for size in random.integers(0, 14, 4000)]
    ids, counts = PieceEncoder(tokenizer_path(name)).encode(texts)
    tokenizer = _tokenizer(name)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]


@needs_vocabulary
def test_store_round_trip(spark, tmp_path):
    rows = [r for r in ODD if r[0] is not None][:5] + [(i, prose(i, i), "en", "a") for i in range(10, 60)]
    token_store.write_tokens(frame(spark, rows).repartition(7), f"{tmp_path}/store", tokenizer_path("byte_bpe_50k.json"))
    found, start = token_store.read_tokens(spark, f"{tmp_path}/store").sort("doc_id").collect(), 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = _encoded("byte_bpe_50k.json", text, 0)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_store.write_tokens(frame(spark, []), f"{tmp_path}/none", tokenizer_path("byte_bpe_50k.json"))
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0


@needs_vocabulary
def test_packed_pieces_rebuild_texts_and_fill_sequences(spark):
    texts = {i: prose(i, i * 9) for i in range(80)} | {100: None, 101: "", 102: prose(3, 9000)}
    packed = packing.pack(frame(spark, [(i, t, "en", "a") for i, t in texts.items()]), tokenizer_path("word_bpe_49k.json")).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        documents[r["doc_id"]].append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        ids = _encoded("word_bpe_49k.json", text, 1)
        assert b"".join(part for _, part, _ in sorted(documents[doc_id])) == ids.tobytes()
        assert {n for *_, n in documents[doc_id]} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r["length"] for r in packed)
    assert len(sequences) <= total / 2048 * 1.02 + 8
    odd = packing.pack(frame(spark, ODD), tokenizer_path("word_bpe_49k.json"))
    assert odd.where("start = 0").count() == len(ODD)
    assert packing.pack(frame(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0


@needs_vocabulary
def test_pipeline_stages_keep_document_columns(spark, small_dir):
    import corpus_pipeline

    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = documents
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, small_dir)
        assert kept.columns == documents.columns and kept.count() > 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in kept.select("doc_id").distinct().collect()}
