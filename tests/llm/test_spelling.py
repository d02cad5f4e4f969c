"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_rows import ODD, frame

from marquee.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute_force(texts: list[str | None], letters: int, least: int, ratio: int) -> dict[str, tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counted = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    kept = {w: n for w, n in counted.items() if len(w) >= letters and n >= least}
    near = {w: [] for w in kept}
    for a, b in combinations(kept, 2):
        if _one_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(others, key=lambda o: (-kept[o], o), default=None) for w, others in near.items()}
    form = {w: f if f and kept[f] >= ratio * kept[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}


def _texts() -> list[str]:
    chance = random.Random(2)
    stems = ["".join(chance.choices("abcé", k=chance.randint(5, 8))) for _ in range(25)] + ["aaaaaaa", "aaaaaa", "abababab"]
    texts = []
    for stem in stems:
        words, word = [stem] * 400, stem
        for left in (60, 9, 3, 2):
            at = chance.randrange(len(word))
            word = word[:at] + chance.choice(["", "a", "b", "x", word[at] * 2]) + word[at + 1 :]
            words += [word] * left
        chance.shuffle(words)
        texts += [", ".join(words[:200]), "\n".join(words[200:]).upper().replace("É", "é")]
    return texts


@pytest.mark.parametrize("crowded", [2000, 3])
def test_variants_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    texts = _texts()
    rows = [(i, text, "en", "a") for i, text in enumerate(texts)] + ODD
    found = {r["word"]: tuple(r)[1:] for r in spelling.variants(frame(spark, rows).repartition(6), 5, 2, 3).collect()}
    expected = _brute_force([row[1] for row in rows], 5, 2, 3)
    assert any(r != w and form != r for w, (form, r, *_) in expected.items() if form)
    assert found == expected


def test_no_words(spark):
    assert spelling.variants(frame(spark, [])).count() == 0
    assert spelling.variants(frame(spark, [(1, None, None, None), (2, "short words 123", "en", "a")])).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("ab", min_size=3, max_size=7), max_size=25), st.integers(3, 6))
def test_windows_share_out_all_pairs(words, size):
    """Every pair is found in exactly one of the windows that a length is cut into."""
    cuts = sorted({0, size // 2, size * 3 // 4, size})
    found = Counter()
    for low, high in zip(cuts, cuts[1:]):
        groups = {}
        for word in words:
            if len(word) in (size, size + 1):
                groups.setdefault((word[:low], word[len(word) - size + high :]), []).append(word)
        for group in groups.values():
            found.update(tuple(sorted(p)) for p in spelling.pairs_in_window(group, size, low, high))
    near = {p for p in combinations(sorted(words), 2) if _one_apart(*p) and min(map(len, p)) == size}
    assert found == Counter(near)


def test_acceptor_shares_endings():
    words = sorted(a + b for a in ("form", "norm", "storm") for b in ("ing", "al", "ed"))
    acceptor = spelling.Acceptor(words)
    live = {0} | {to for after in acceptor.next for to in after.values()}
    assert len(live) < sum(map(len, words)) / 3
    assert sorted(acceptor.common(0, 0)) == words
