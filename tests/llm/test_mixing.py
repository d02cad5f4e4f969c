"""Mixing: targets by hand, the splitting tree, and what whole mixes take."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from made_rows import ODD, frame, prose

from marquee.llm import mixing


def test_targets_share_excess_by_weight():
    weights = mixing.cycle_weights(["b", None, "a"])
    assert weights == {"a": 5, "b": 2, None: 1}
    assert mixing.targets({"a": 100, "b": 100, None: 10}, weights) == {"a": 131.25, "b": 52.5, None: 26.25}
    capped = mixing.targets({"a": 100, "b": 100, None: 5}, weights)
    assert capped[None] == 15 and capped["a"] == pytest.approx(190 * 5 / 7) and capped["b"] == pytest.approx(190 * 2 / 7)


def test_tree_deals_out_every_draw_once():
    quotas = np.array([7, 0, 900, 41])
    spans = [mixing.shard_quota(quotas, 13, shard, seed=3) for shard in range(13)]
    for source, quota in enumerate(quotas):
        draws = [d for first, count in spans for d in range(first[source], first[source] + count[source])]
        assert sorted(draws) == list(range(quota))
    assert max(int(c.sum()) for _, c in spans) - min(int(c.sum()) for _, c in spans) <= 4


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 30), "en", "abc"[min(2, i % 10)]) for i in range(1500)]
    documents = frame(spark, rows)
    dealt = mixing.assign_shards(documents).collect()
    taken, target = Counter(), {}
    for row in dealt:
        assert row["size"] == 20 + row["doc_id"] % 30 and len(row["shards"]) <= 3
        taken[row["source"]] += row["size"] * len(row["shards"])
        target[row["source"]] = row["target"]
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.02)
    again = mixing.assign_shards(documents.repartition(5)).collect()
    assert {r["doc_id"]: r["shards"] for r in again} == {r["doc_id"]: r["shards"] for r in dealt}
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({r["doc_id"]: len(r["shards"]) for r in dealt if r["shards"]})


def test_odd_and_no_rows(spark):
    odd = frame(spark, ODD)
    sizes = {r["doc_id"]: r["size"] for r in mixing.assign_shards(odd).collect()}
    assert sizes == {1: 0, 2: 0, 3: 0, 4: 30_000, 5: 3, 6: 3, None: 4}
    assert mixing.mix(odd).columns == odd.columns
    assert mixing.mix(odd.limit(0)).count() == 0
