"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

The corpus vocabulary is a finite-state acceptor, minimised so that equal endings share
their states. Composed with a transducer that makes exactly one edit, and with the acceptor
again, it accepts the pairs of near words. The acceptor is partitioned by the states that
pairs start from: two near words agree in all letters outside some window that holds the
edit, so words are grouped by those letters. Windows of crowded groups are halved until each
group is small enough for one task; a pair is accepted in exactly one window.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import join_small, stage, text_slices

#: Letters are A to Z and those from U+00C0 to U+00FF; only A to Z are lower-cased.
_WORD = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Words that a task counts before it hands them on, and pairs in one batch of results.
_COUNTED_WORDS, _PAIRS_AT_ONCE = 300_000, 50_000
#: Words in a group from which its window is halved.
CROWDED = 2000

WINDOW = ["size", "low", "high", "head", "tail"]


def words(text: str) -> list[str]:
    """All words of a text in order, in lower case."""
    return _WORD.findall(text.encode("utf-8", "replace").translate(_LOWER).decode())


def vocabulary(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for long and frequent enough words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()
        for batch in chain(text_slices(batches), [None]):
            if batch is None or len(counted) > _COUNTED_WORDS:
                long = {word: n for word, n in counted.items() if len(word) >= min_letters}
                yield pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})
                counted = Counter()
            if batch is not None:
                for text in batch.column("text").drop_null().to_pylist():
                    counted.update(words(text))

    counted = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """A minimal acyclic automaton for a sorted list of distinct words."""

    def __init__(self, words: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.accepts: list[bool] = [False]
        known: dict[tuple, int] = {}
        path: list[tuple[int, str]] = []

        def settle(depth: int) -> None:
            """Replace the states of the last word beyond ``depth`` by equal ones already known."""
            while len(path) > depth:
                parent, letter = path.pop()
                state = self.next[parent][letter]
                self.next[parent][letter] = known.setdefault((self.accepts[state], *self.next[state].items()), state)

        last = ""
        for word in words:
            shared = len(os.path.commonprefix((last, word)))
            settle(shared)
            state = self.next[path[-1][0]][path[-1][1]] if path else 0
            for letter in word[shared:]:
                self.next.append({})
                self.accepts.append(False)
                self.next[state][letter] = len(self.next) - 1
                path.append((state, letter))
                state = len(self.next) - 1
            self.accepts[state] = True
            last = word
        settle(0)

    def common(self, one: int, other: int) -> Iterator[str]:
        """Endings that are accepted from both states."""
        waiting = [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.accepts[one] and self.accepts[other]:
                yield read
            after, beside = self.next[one], self.next[other]
            waiting += [(after[letter], beside[letter], read + letter) for letter in after.keys() & beside.keys()]

    def one_edit(self, depth: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs that agree up to one replaced or inserted letter after at most ``depth`` others.

        Pairs with an insertion into a run of one letter may come several times.
        """
        waiting = [(0, "")]
        while waiting:
            state, read = waiting.pop()
            after = self.next[state]
            for letter, to in after.items():
                for end in self.common(state, to):
                    yield read + end, read + letter + end
            for (letter, to), (instead, beside) in combinations(after.items(), 2):
                for end in self.common(to, beside):
                    yield read + letter + end, read + instead + end
            if len(read) < depth:
                waiting += [(to, read + letter) for letter, to in after.items()]


def pairs_in_window(words: Iterable[str], size: int, low: int, high: int) -> set[tuple[str, str]]:
    """Near pairs of words that share their first ``low`` letters, the edit lying before ``high``.

    The shorter word of a pair has ``size`` letters.
    """
    words = sorted(words)
    head = words[0][:low]
    found = set()
    for one, other in Acceptor([word[low:] for word in words]).one_edit(high - low):
        if min(len(one), len(other)) == size - low:
            at = low + len(os.path.commonprefix((one, other)))
            if low <= at < high or at == high == size:
                found.add((head + one, head + other))
    return found


def _compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each group; groups arrive one after another."""

    def pairs() -> Iterator[tuple[str, int, str, int]]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for (size, low, high, *_), group in groupby(rows, itemgetter(*range(len(WINDOW)))):
            counts = {word: n for *_, word, n in group}
            if len(counts) > 1:
                yield from ((a, counts[a], b, counts[b]) for a, b in pairs_in_window(counts, size, low, high))

    found = pairs()
    while some := [pair for _, pair in zip(range(_PAIRS_AT_ONCE), found)]:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*some), [pa.string(), pa.int64()] * 2)]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "near", "near_n"])


def _windowed(rows: DataFrame) -> DataFrame:
    """Add the letters before and after the window of each row."""
    head, tail = F.left("word", "low"), F.right("word", F.col("size") - F.col("high"))
    return rows.select("size", "low", "high", head.alias("head"), tail.alias("tail"), "word", "n")


def near_pairs(vocabulary: DataFrame, min_letters: int = 6) -> DataFrame:
    """All pairs of words of a ``vocabulary`` (distinct ``word``, ``n``) that are one letter apart.

    Exactly one inserted, deleted or replaced letter parts them. Each pair comes once:
    ``word``, ``n``, ``near``, ``near_n``. Words shorter than ``min_letters`` have no partners.
    """
    letters = F.length("word")
    # A word meets those of its own length and longer ones, and as the longer one those before.
    sizes = F.filter(F.array(letters, letters - 1), lambda size: size >= min_letters)
    rows = vocabulary.select("word", "n", F.explode(sizes).alias("size"))
    middle = F.floor(F.col("low") + (F.col("high") - F.col("low")) / 2).cast("int")
    halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))).alias("half")

    def halved(rows: DataFrame) -> DataFrame:
        return _windowed(rows.select("word", "n", "size", halves).select("word", "n", "size", "half.*"))

    waiting = halved(rows.withColumns({"low": F.lit(0), "high": F.col("size")}))
    ready = []
    while True:
        waiting = stage(waiting, "word-windows")
        crowded = waiting.where("high - low > 1").groupBy(*WINDOW).count().where(F.col("count") > CROWDED)
        crowded = stage(crowded.select(*WINDOW), "crowded-windows")
        if crowded.isEmpty():
            break
        ready.append(join_small(waiting, crowded, WINDOW, "left_anti"))
        waiting = halved(join_small(waiting, crowded, WINDOW, "left_semi"))
    for rows in ready:
        waiting = waiting.unionByName(rows)
    grouped = waiting.repartition(*WINDOW).sortWithinPartitions(*WINDOW)
    return grouped.mapInArrow(_compose, "word string, n long, near string, near_n long")


def variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the frequent spelling it is a variant of.

    ``documents`` needs only ``text``; null and empty texts have no words. Returns one row per
    word of at least ``min_letters`` letters and ``min_count`` occurrences: ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is the most frequent word one letter
    away (ties: the first in code-point order) if it occurs at least ``ratio`` times (over 1) as
    often, else null. ``root`` is where following forms ends, the word itself without a form.
    """
    counted = stage(vocabulary(documents, min_letters, min_count), "vocabulary")
    pairs = stage(near_pairs(counted, min_letters), "near-words")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.less") >= ratio * F.col("n")
    rows = counted.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    rows = stage(rows, "word-forms")
    # Counts grow by ``ratio`` with every step to a form, so few steps lead to a root; each round doubles those taken.
    steps = int(math.log((rows.agg(F.max("n")).first()[0] or min_count) / min_count, ratio) + 1)
    roots = stage(rows.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    for _ in range((steps - 1).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
