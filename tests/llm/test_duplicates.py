"""Near-equal lines and documents, fingerprints and licence notices against plain-Python rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made_rows import ODD, frame, prose
from pyspark.sql import functions as F

from marquee.llm import fingerprints, license_scan, line_dedup, near, weighted_dedup


def _classes(items: list, linked) -> dict:
    """Union-find over all pairs: every item with the first of its class."""
    first = {i: i for i in items}

    def find(i):
        while first[i] != i:
            i = first[i]
        return i

    for n, a in enumerate(items):
        for b in items[n + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                first[high] = low
    return {i: find(i) for i in items}


def _jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def _shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("at_once", [12, 1_000_000])
def test_components_equal_union_find(spark, at_once):
    chosen = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [tuple(sorted(chosen.sample(range(50, 120), 2))) for _ in range(45)]
    found = near.components(spark.createDataFrame(links, "a long, b long").repartition(5), at_once).collect()
    every = sorted({x for link in links for x in link})
    assert {r["text_id"]: r["class_id"] for r in found} == _classes(every, lambda a, b: (a, b) in links)
    assert len(found) == len(every)
    assert near.components(spark.createDataFrame([], "a long, b long")).count() == 0


def _edited(text: str, seed: int) -> str:
    words = text.split()
    words[seed * 7 % len(words)] = f"edit{seed}"
    return " ".join(words)


def test_document_classes_equal_all_pairs(spark):
    texts = {i: prose(i, 80 + i) for i in range(30)}
    texts |= {100 + i: _edited(texts[i % 6], i) for i in range(40)}
    texts |= {200 + i: texts[i] for i in range(5)}
    sets = {i: _shingles(t) for i, t in texts.items()}
    expected = _classes(sorted(texts), lambda a, b: _jaccard(sets[a], sets[b]) >= 0.8)
    documents = frame(spark, [(i, t, "en", "a") for i, t in texts.items()])
    assert {r["doc_id"]: r["class_id"] for r in weighted_dedup.near_classes(documents).collect()} == expected
    kept = weighted_dedup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_copies_edited_separately_join_their_base(spark):
    base = prose(7, 104).split()
    chosen = random.Random(8)
    copies = []
    for i in range(400):
        words = list(base)
        for at in chosen.sample(range(len(base)), 2):
            words[at] = f"edit{i}"
        copies.append(" ".join(words))
    rows = [(i, t, "en", "a") for i, t in enumerate([*copies, " ".join(base)])]
    assert {r["class_id"] for r in weighted_dedup.near_classes(frame(spark, rows)).collect()} == {0}


@pytest.mark.parametrize("few", [2, 16, 1000])
def test_links_among_texts_equal_all_pairs(monkeypatch, few):
    monkeypatch.setattr(near, "FEW", few)
    monkeypatch.setattr(near, "COLUMNS_AT_ONCE", 50)
    chosen = np.random.default_rng(3)
    sets = [np.setdiff1d(np.arange(k % 4 * 60, k % 4 * 60 + 90), chosen.integers(0, 300, 40)) for k in range(60)]
    names = np.arange(60) * 7
    below = dict(zip(*near.links_among(names, sets, 0.8)[::-1]))
    plain = [set(s.tolist()) for s in sets]
    expected = _classes(list(range(60)), lambda a, b: _jaccard(plain[a], plain[b]) >= 0.8)
    assert {i: below.get(i * 7, i * 7) // 7 for i in range(60)} == expected
    assert 1 < len(set(expected.values())) < 60


def test_signature_estimates_probability_jaccard():
    random_ = np.random.default_rng(1)
    hashes = random_.integers(1, 2**63, 300, dtype=np.uint64)
    left, right = np.ones(200), random_.uniform(1, 3, 200)
    a, b = weighted_dedup.signatures([(hashes[:200], left), (hashes[100:], right)], slots=4000)
    one, two = np.zeros(300), np.zeros(300)
    one[:200], two[100:] = left, right
    both = (one > 0) & (two > 0)
    expected = sum(1 / np.maximum(one / one[i], two / two[i]).sum() for i in np.flatnonzero(both))
    assert (a == b).mean() == pytest.approx(expected, abs=0.035)


def test_line_classes_equal_all_pairs(spark):
    base = [prose(i, 25) for i in range(12)]
    lines = {(d, n): base[(d * 5 + n) % 12] for d in range(8) for n in range(4)}
    lines |= {(d, 4): base[d].replace("a", "z", 1) for d in range(8)}
    lines |= {(d, 5): "ab" for d in range(8)} | {(d, 6): " " for d in range(8)}
    sets = {at: {line[i : i + 8] for i in range(len(line) - 7)} for at, line in lines.items()}
    seen = [at for at in sorted(lines) if lines[at].strip()]
    expected = _classes(seen, lambda a, b: lines[a] == lines[b] or (sets[a] and sets[b] and _jaccard(sets[a], sets[b]) >= 0.8))
    documents = frame(spark, [(d, "\n".join(lines[d, n] for n in range(7)), "en", "a") for d in range(8)])
    found = {(r["doc_id"], x["line"]): (x["kept_doc_id"], x["kept_line"]) for r in line_dedup.repeated_lines(documents).collect() for x in r["removed"]}
    assert found == {at: kept for at, kept in expected.items() if at != kept}
    left = line_dedup.drop_repeated_lines(documents)
    assert left.columns == documents.columns
    for row in left.collect():
        d = row["doc_id"]
        assert row["text"] == "\n".join(lines[d, n] for n in range(7) if (d, n) not in found)


def _changed(line: str, at: int) -> str:
    return line[:at] + "#" + line[at + 1 :]


def test_lines_edited_separately_join_their_base(spark):
    base = prose(5, 40)[:107]
    lines = [_changed(base, i % 91 + 8).replace("#", chr(0x30 + i // 91)) for i in range(300)] + [base]
    removed = line_dedup.repeated_lines(frame(spark, [(1, "\n".join(lines), "en", "a")])).collect()
    assert [(x["line"], x["kept_line"]) for r in removed for x in r["removed"]] == [(i, 0) for i in range(1, 301)]


def test_near_equal_lines_of_one_template_are_found(spark):
    template = prose(6, 40)[:92]
    lines = [template + prose(100 + i, 12)[:22] for i in range(3000)]
    # The first 200 lines come again with one letter changed.
    lines += [_changed(lines[i], 10 + i % 70) for i in range(200)]
    documents = frame(spark, [(d, "\n".join(lines[d * 100 : d * 100 + 100]), "en", "a") for d in range(32)])
    found = {r["doc_id"] * 100 + x["line"]: x["kept_doc_id"] * 100 + x["kept_line"] for r in line_dedup.repeated_lines(documents).collect() for x in r["removed"]}
    assert found == {3000 + i: i for i in range(200)}


def test_sketches_are_exact_below_their_size_and_close_above(spark):
    texts = [prose(1, 90), _edited(prose(1, 90), 3), "", prose(2, 5000), prose(2, 4000)]
    rows = frame(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    sketched = fingerprints.add_sketch(rows, "text", "words")
    pair = sketched.select("doc_id", "words").alias("l").crossJoin(sketched.select("doc_id", "words").alias("r"))
    a, b = F.col("l.words"), F.col("r.words")
    found = pair.select(
        F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), fingerprints.resemblance(a, b).alias("like"),
        fingerprints.containment(a, b).alias("within"), fingerprints.shingle_count(fingerprints.merge(a, b)).alias("n"),
    ).collect()
    sets = [_shingles(t) for t in texts]
    for r in found:
        one, two = sets[r["a"]], sets[r["b"]]
        small = len(one | two) < fingerprints.SIZE
        assert r["like"] == pytest.approx(_jaccard(one, two), abs=1e-9 if small else 0.12)
        assert r["within"] == pytest.approx(len(one & two) / len(one) if one else 1.0, abs=1e-9 if small else 0.12)
        assert r["n"] == pytest.approx(len(one | two), rel=1e-9 if small else 0.25)


def test_notices_are_found_anywhere(spark):
    mit = license_scan.NOTICES["MIT"]
    rows = [
        (1, f"{prose(1, 5000)} {mit} {prose(2, 700)}", "en", "a"),
        (2, f"{prose(3, 31)}\n * {mit.upper().replace(', ', ' -- ')}", "en", "a"),
        (3, prose(4, 9000), "en", "a"),
        (4, " ".join(mit.split()[:12]), "en", "a"),
    ]
    found = license_scan.find_notices(frame(spark, rows + [(10 + (r[0] or 90), *r[1:]) for r in ODD])).collect()
    assert [(r["doc_id"], r["license"], r["share"]) for r in sorted(found)] == [(1, "MIT", 1.0), (2, "MIT", 1.0)]
    assert 4900 < min(found)["word"] + 60 and min(found)["word"] <= 5000


def test_related_licences_are_told_apart(spark):
    names = ["GPL-1.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"]
    texts = [f"{prose(i, 50)} {license_scan.NOTICES[name]}. {prose(9 + i, 50)}" for i, name in enumerate(names)]
    # Two licences one after the other are both there.
    texts.append(f"{license_scan.NOTICES['GPL-2.0']}. {license_scan.NOTICES['GPL-3.0']}.")
    found = license_scan.find_notices(frame(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [*enumerate(names), (7, "GPL-2.0"), (7, "GPL-3.0")]


def test_every_known_licence_is_found_under_its_name(spark):
    names = sorted(license_scan.NOTICES)
    rows = [(i, f"{prose(i, 40)}\n{license_scan.NOTICES[name]}\n{prose(900 + i, 40)}", "en", "a") for i, name in enumerate(names)]
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_notices(frame(spark, rows)).collect()}
    assert [name for i, name in enumerate(names) if (i, name) not in found] == []
    assert {"ISC (text)", "Unlicense (text)", "EPL-2.0", "CC-BY-SA-4.0", "CC-BY-NC-SA-4.0"} <= set(names)


def test_short_notices_are_found_beside_long_ones(spark):
    notices = {"short": prose(1, 20), "long": prose(2, 35)}
    rows = [(i, f"{prose(10 + i, i % 90)} {notices['short']} {prose(9000 + i, 60)}", "en", "a") for i in range(4000)]
    found = license_scan.find_notices(frame(spark, rows), notices)
    assert found.where("license = 'short' and share = 1").count() == len(rows)


def test_odd_and_no_rows(spark):
    odd = frame(spark, ODD)
    classes = {r["doc_id"]: r["class_id"] for r in weighted_dedup.near_classes(odd).collect()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    left = line_dedup.drop_repeated_lines(odd, report="words")
    assert left.count() == len(ODD) and set(left.columns) == set(odd.columns)
    for apply in (weighted_dedup.near_classes, weighted_dedup.drop_near_duplicates, line_dedup.drop_repeated_lines, license_scan.find_notices):
        assert apply(odd.limit(0)).count() == 0


def test_line_similarities_equal_those_of_plain_sets():
    # Made-up lines: repeats, odd scripts, a long run of one letter, and lines too short for a shingle.
    lines = ["the quick brown fox jumps", "the quick brown fox jumped", "naïve 中文字 text here", "a" * 5000, "a" * 9, "short", ""]
    pairs = [(a, b) for a in lines for b in lines]

    def shingles(line):
        data = line.encode()
        return {data[i : i + 8] for i in range(len(data) - 7)}

    want = [len(shingles(a) & shingles(b)) / max(1, len(shingles(a) | shingles(b))) for a, b in pairs]
    left, right = (np.array(side, object) for side in zip(*pairs))
    assert line_dedup.similarities(left, right).tolist() == want
