"""Toxicity and quality: held-out accuracy, the chain's marginals by enumeration, odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from made_rows import ODD, frame, prose

from marquee.llm import line_quality, toxicity
from marquee.llm.labelled import CUT

#: Made-up words that stand for insults in these tests.
INSULTS = ("zurgle", "quaffnot", "brindlewit")


def _toxic(i: int) -> str:
    words = prose(i, 60).split()
    if i % 4 == 0:
        words[i % 50] = INSULTS[i % 3] + ("s" if i % 5 == 0 else "")
    return " ".join(words)


def _line_text(i: int) -> str:
    if i % 2:
        return "\n".join(prose(i * 10 + k, 12).capitalize() + "." for k in range(4))
    return "\n".join(f"{i * k} | $$$ {k} ### | MENU 12{k}" for k in range(5))


def test_toxic_words_are_learned(spark):
    rows = pd.DataFrame({"text": [_toxic(i) for i in range(1200)], "lang": "en"})
    rows["label"] = (np.arange(1200) % 4 == 0).astype(int)
    model = toxicity.train(rows, 0.25)
    fresh = range(5000, 5400)
    found = model.score([_toxic(i) for i in fresh]) >= CUT
    assert (found == np.array([i % 4 == 0 for i in fresh])).mean() > 0.97
    # One such word counts wherever it stands in a long text.
    assert model.score([prose(7, 20_000) + " zurgle"])[0] > model.score([prose(7, 20_000)])[0]
    kept = toxicity.drop_toxic(frame(spark, [*ODD, (9, _toxic(5000), "en", "a")]), model)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 5, 6]


def test_marginals_equal_enumeration():
    random = np.random.default_rng(2)
    model = line_quality.LineChain(np.zeros((0, 0)), np.zeros(1), random.normal(size=(2, 2)))
    counts = np.array([3, 1, 5])
    scores = random.normal(size=9)
    good, pairs = model.marginals(scores, counts)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        own, total, seen, both = scores[at : at + n], 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(np.dot(own, labels) + sum(model.pairs[s] for s in steps))
            total, seen = total + weight, seen + weight * np.array(labels)
            for step in steps:
                both[step] += weight
        expected.extend(seen / total)
        expected_pairs += both / total
        at += n
    np.testing.assert_allclose(good, expected)
    np.testing.assert_allclose(pairs, expected_pairs)


def test_good_lines_are_learned(spark):
    documents = frame(spark, [(i, _line_text(i), "en", "a") for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = line_quality.fit(documents, labels)
    scored = line_quality.score(documents, model).where("doc_id >= 300").collect()
    assert all((r["quality"] >= CUT) == (r["doc_id"] % 2 == 1) for r in scored)


def test_odd_rows_and_missing_labels(spark):
    odd = frame(spark, ODD)
    for module, label in ((toxicity, "toxic"), (line_quality, "quality")):
        none = spark.createDataFrame([(5, None), (None, 1)], f"doc_id long, {label} int")
        scored = module.score(odd, module.fit(odd, none), "words")
        assert scored.columns == odd.columns
        assert all(0 <= r["words"] <= 1 for r in scored.collect()) and scored.count() == len(ODD)
        assert module.score(odd.limit(0), module.fit(odd.limit(0), none)).count() == 0
