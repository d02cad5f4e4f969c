"""Toxic texts by a small convolutional classifier over hashed word embeddings.

A word's embedding is the mean of those of the word and of its beginnings, each hashed, so
inflected and rare forms resemble known ones. Filters over one, two and three words slide
along the whole text; the strongest response of each decides. Everything is trained in numpy
on a bounded sample. Thresholds are calibrated for each language, but the score of a text
depends on its words alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import labelled

BUCKETS, WIDTH, FILTERS, SPANS = 1 << 18, 8, 8, (1, 2, 3)
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”„‘’…–—¿¡"
#: Words kept with their embedding by a worker; it starts afresh beyond, which only costs time.
_KEPT_WORDS = 400_000
_CHARS_AT_ONCE = 1_000_000
#: Texts that a word is taken to have been in, by chance, before any is read.
_DOUBT = 8


def buckets(word: str) -> list[int]:
    """The hash buckets of a word and of its first 4 and 6 letters, without outer punctuation."""
    word = word.strip(_EDGES).encode("utf-8", "replace")
    if not word:
        return []
    return [zlib.crc32(part) % BUCKETS for part in (word + b" ", word[:4], word[:6])]


class _Words(dict):
    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        return number


def _numbered(words: _Words, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, each text followed by blanks (0), and where texts start."""
    blanks = [0] * max(SPANS)
    rows = [[*map(words.__getitem__, (t or "").lower().split()), *blanks] for t in texts]
    sizes = np.array([len(r) for r in rows], np.int64)
    return np.fromiter(chain.from_iterable(rows), np.int64, sizes.sum()), np.cumsum(sizes) - sizes


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words in a row, and how many belong to each word."""
    found = [buckets(w) for w in words]
    return np.fromiter(chain.from_iterable(found), np.int64), np.array([len(x) for x in found], np.int64)


@dataclass
class ToxicityModel:
    """Trained weights, and the thresholds by language."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    calibration: labelled.Calibration | None = None
    thresholds: dict[str, float] = field(default_factory=dict)
    _words: _Words = field(default_factory=_Words, repr=False)
    _vectors: np.ndarray | None = field(default=None, repr=False)

    def embed(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean embedding of each word's buckets; zero for a word without any."""
        sums = np.concatenate([np.zeros((1, WIDTH), np.float32), np.cumsum(self.table[grams], axis=0, dtype=np.float64)])
        ends = np.cumsum(counts)
        return ((sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)[:, None]).astype(np.float32)

    def responses(self, vectors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Response of every filter at every word of texts that end, with their blanks, at ``ends``."""
        every = np.concatenate([self.filters[span].transpose(1, 0, 2).reshape(WIDTH, -1) for span in SPANS], axis=1)
        parts = vectors @ every
        out, at = np.empty((len(vectors), FILTERS * len(SPANS)), np.float32), 0
        for s, span in enumerate(SPANS):
            held = out[:, s * FILTERS : (s + 1) * FILTERS]
            held[:] = parts[:, at : at + FILTERS]
            for k in range(1, span):
                held[:-k] += parts[k:, at + k * FILTERS : at + (k + 1) * FILTERS]
            at += span * FILTERS
        # From the last blanks a filter would reach into the next text.
        for k in range(1, max(SPANS)):
            out[ends - k] = 0
        return out

    def raw(self, texts: list[str]) -> np.ndarray:
        """Raw scores of whole texts."""
        if self._vectors is None or len(self._words) > _KEPT_WORDS:
            self._words, self._vectors = _Words(), np.zeros((1, WIDTH), np.float32)
        numbers, starts = _numbered(self._words, texts)
        new = list(self._words)[len(self._vectors) - 1 :]
        if new:
            self._vectors = np.concatenate([self._vectors, self.embed(*_grams(new))])
        held = self.responses(self._vectors[numbers], np.append(starts[1:], len(numbers)))
        pooled = np.maximum.reduceat(held, starts, axis=0)
        return np.maximum(pooled + self.bias, 0) @ self.out[:-1] + self.out[-1]

    def forget(self) -> None:
        """Drop the words kept from scored texts."""
        self._words, self._vectors = _Words(), None

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1, where ``labelled.CUT`` best parts toxic from clean texts."""
        if self.calibration is None:
            return np.zeros(len(texts))
        found, low = [], 0
        ends = np.cumsum([len(t or "") for t in texts]) // _CHARS_AT_ONCE
        for high in [*(np.flatnonzero(np.diff(ends)) + 1), len(texts)]:
            if high > low:
                found.append(self.calibration(self.raw(texts[low:high])))
            low = high
        return np.concatenate(found) if found else np.zeros(0)


def _runs(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after another."""
    return np.repeat(firsts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _log_odds(numbers, starts, label, grams, counts) -> np.ndarray:
    """How much likelier each bucket is in toxic than in clean texts; what is rare tells little."""
    text = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(numbers)))
    seen = np.unique(text[numbers > 0] * (len(counts) + 1) + numbers[numbers > 0])
    text, word = seen // (len(counts) + 1), seen % (len(counts) + 1) - 1
    first = np.cumsum(counts) - counts
    both = np.unique(np.repeat(text, counts[word]) * BUCKETS + grams[_runs(first[word], counts[word])])
    toxic = label[both // BUCKETS] == 1
    has = [np.bincount(both[side] % BUCKETS, minlength=BUCKETS) for side in (toxic, ~toxic)]
    share = label.mean()
    odds = np.log((has[0] / share + _DOUBT) / (has[1] / (1 - share) + _DOUBT))
    return np.where(has[0] + has[1] > 0, odds, 0.0)


def train(rows: pd.DataFrame, share: float, epochs: int = 5, seed: int = 5) -> ToxicityModel:
    """Train on ``rows`` (``text``, ``lang``, ``label``); a quarter of them is kept for calibration.

    Without documents of both classes the model scores every text 0.
    """
    random = np.random.default_rng(seed)
    model = ToxicityModel(
        random.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32),
        {s: random.normal(0, 0.05, (s, WIDTH, FILTERS)).astype(np.float32) for s in SPANS},
        np.zeros(FILTERS * len(SPANS), np.float32),
        np.append(random.normal(0.3, 0.05, FILTERS * len(SPANS)), -1.0).astype(np.float32),
    )
    rows = rows.assign(kept=labelled.set_aside(rows))
    learn = rows[~rows["kept"]].reset_index(drop=True)
    if learn["label"].nunique() < 2 or rows[rows["kept"]]["label"].nunique() < 2:
        return model
    words, label = _Words(), learn["label"].to_numpy()
    numbers, starts = _numbered(words, learn["text"].tolist())
    grams, counts = _grams(list(words))
    ends, firsts = np.append(starts[1:], len(numbers)), np.append(0, np.cumsum(counts) - counts)
    # Start from what single word parts tell; training combines them.
    model.table[:, 0] = _log_odds(numbers, starts, label, grams, counts)
    for span in SPANS:
        model.filters[span][:, 0, :] += 1 / span
    counts = np.append(0, counts)
    rate = 0.02
    for epoch in range(epochs):
        for at in np.array_split(random.permutation(len(learn)), max(1, len(learn) // 16)):
            word = np.concatenate([numbers[starts[i] : ends[i]] for i in at])
            size = ends[at] - starts[at]
            first = np.cumsum(size) - size
            known, where = np.unique(word, return_inverse=True)
            vectors = model.embed(grams[_runs(firsts[known], counts[known])], counts[known])[where]
            held = model.responses(vectors, first + size)
            top = np.stack([f + np.argmax(held[f : f + s], axis=0) for f, s in zip(first, size)])
            pooled = np.take_along_axis(held, top, axis=0) + model.bias
            hidden = np.maximum(pooled, 0)
            miss = 1 / (1 + np.exp(-np.clip(hidden @ model.out[:-1] + model.out[-1], -30, 30))) - label[at]
            back = (miss[:, None] * model.out[:-1] * (pooled > 0)).astype(np.float32)
            model.out[:-1] -= rate * (miss @ hidden) / len(at)
            model.out[-1] -= rate * miss.mean()
            model.bias -= rate * back.mean(axis=0)
            moved = np.zeros((len(known), WIDTH), np.float32)
            for s, span in enumerate(SPANS):
                some = slice(s * FILTERS, (s + 1) * FILTERS)
                for k in range(span):
                    seen = np.minimum(top[:, some] + k, len(word) - 1)
                    np.add.at(moved, where[seen].ravel(), (back[:, some, None] * model.filters[span][k].T).reshape(-1, WIDTH))
                    model.filters[span][k] -= rate * np.einsum("df,dfw->wf", back[:, some], vectors[seen]) / len(at)
            hit = np.flatnonzero(moved.any(axis=1) & (counts[known] > 0))
            parts, times = grams[_runs(firsts[known[hit]], counts[known[hit]])], counts[known[hit]]
            np.subtract.at(model.table, parts, rate * np.repeat(moved[hit] / times[:, None], times, axis=0))
    held_out = rows[rows["kept"]]
    raw, label = model.raw(held_out["text"].tolist()), held_out["label"].to_numpy()
    model.calibration = labelled.Calibration.fit(raw, label, share)
    score = model.calibration(raw)
    for lang, own in held_out.assign(score=score).groupby("lang"):
        if own["label"].nunique() == 2 and len(own) >= 40:
            fitted = labelled.Calibration.fit(own["score"].to_numpy(), own["label"].to_numpy(), share)
            model.thresholds[lang] = float(np.clip(fitted.cut, 0.5, 0.9))
    model.forget()
    return model


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``toxic``).

    See ``labelled.sample`` for the bound on what is learned from.
    """
    return train(labelled.sample(documents, labels, "toxic"), labelled.share_of_ones(labels, "toxic"))


def score(documents: DataFrame, model: ToxicityModel, to: str = "toxicity") -> DataFrame:
    """``documents`` with column ``to``: the score of each whole text, 0 to 1.

    Null, empty and very long texts are scored like any other; rows and other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            for part in parts:
                yield pd.Series(shared.value.score(part.tolist()))
        finally:
            # Workers outlive their task; later stages need the memory.
            shared.value.forget()

    return documents.withColumn(to, scored(F.col("text").cast("string")))


def threshold(model: ToxicityModel):
    """The score from which a text of the row's ``lang`` is rejected."""
    found = F.lit(labelled.CUT)
    for lang, cut in model.thresholds.items():
        found = F.when(F.col("lang") == lang, cut).otherwise(found)
    return found


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those that the model rejects at the threshold of their language.

    Null and empty texts are scored like any other, and kept unless the model finds them toxic.
    """
    # A name that no column has: each text then lies in a row once.
    name = max(documents.columns, key=len) + "_toxicity"
    return score(documents, model, name).where(F.col(name) < threshold(model)).drop(name)
