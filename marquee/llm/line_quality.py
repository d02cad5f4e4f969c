"""Text quality by a linear-chain conditional random field over lines.

Each line is good or bad; what it looks like, what its neighbours look like and their labels
decide. Training takes the label of a document for all its lines. The quality of a text is
the chance of being good, averaged over its lines by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import labelled

BINS = 10
_CHARS_AT_ONCE = 4_000_000


def _byte_classes() -> np.ndarray:
    """For every byte: is it a capital, a digit, a sentence mark, a bar, another sign, a space."""
    chars = [chr(b) for b in range(128)]
    tests = (str.isupper, str.isdigit, lambda c: c in ".,;:!?", lambda c: c == "|", lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:!?|'\"-()", str.isspace)
    return np.array([[t(c) for c in chars] + [False] * 128 for t in tests])


_CLASSES = _byte_classes()


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes plus 1, and how many lines each text has."""
    split = [(t or "").encode("utf-8", "replace").split(b"\n") for t in texts]
    lines = [line for own in split for line in own]
    data = np.frombuffer(b"\n".join(lines) + b"\n", np.uint8)
    sizes = np.array([len(x) + 1 for x in lines], np.int64)
    starts = np.cumsum(sizes) - sizes
    counts = [np.add.reduceat(table[data], starts, dtype=np.int32) for table in _CLASSES]
    words = [line.split() for line in lines]
    total = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    closed = np.array([line.rstrip()[-1:] in (b".", b"!", b"?") for line in lines])
    spaces = counts.pop()
    shares = [c / sizes for c in counts]
    columns = [np.log(sizes), *shares, (sizes - spaces) / (total + 1), distinct / np.maximum(total, 1), np.log1p(total), closed]
    return np.stack(columns, axis=1), sizes, np.array([len(x) for x in split], np.int64)


@dataclass
class LineChain:
    """Weights of the field: feature bins at each offset, and label pairs of neighbours."""

    edges: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    calibration: labelled.Calibration | None = None

    def bins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weight index of every feature of a line and of its neighbours; the last index means none."""
        own = np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)
        own += np.arange(own.shape[1]) * BINS
        none = np.full((1, own.shape[1]), len(self.edges) * BINS)
        starts = np.cumsum(counts) - counts
        before, after = np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])
        before[starts], after[starts + counts - 1] = none, none
        step = len(self.edges) * BINS + 1
        return np.concatenate([before, own + step, after + 2 * step], axis=1)

    def marginals(self, scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each line to be good, and expected label pairs, by the forward-backward rule.

        ``scores`` favour good over bad; all texts advance together, one line at a time.
        """
        order = np.argsort(-counts, kind="stable")
        starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
        local = np.stack([np.zeros_like(scores), scores], axis=1)
        ahead, back = local.copy(), np.zeros_like(local)
        # How many texts have a line number t.
        live = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        for t in range(1, len(live)):
            now = starts[: live[t]] + t
            ahead[now] += np.logaddexp(ahead[now - 1, :1] + self.pairs[0], ahead[now - 1, 1:] + self.pairs[1])
        for t in range(len(live) - 1, 0, -1):
            now = starts[: live[t]] + t
            coming = local[now] + back[now]
            back[now - 1] = np.logaddexp(self.pairs[:, 0] + coming[:, :1], self.pairs[:, 1] + coming[:, 1:])
        joint = ahead + back
        total = np.logaddexp(joint[:, 0], joint[:, 1])
        inner = np.ones(len(scores), bool)
        inner[np.cumsum(counts) - counts] = False
        inner = np.flatnonzero(inner)
        both = ahead[inner - 1][:, :, None] + self.pairs + (local + back)[inner][:, None, :] - total[inner][:, None, None]
        return np.exp(joint[:, 1] - total), np.exp(both).sum(axis=0)

    def raw(self, texts: list[str | None]) -> np.ndarray:
        """Raw quality of whole texts: the log odds of the length-weighted share of good lines."""
        features, sizes, counts = line_features(texts)
        good, _ = self.marginals(self.weights[self.bins(features, counts)].sum(axis=1), counts)
        starts = np.cumsum(counts) - counts
        share = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1, where ``labelled.CUT`` best parts good from bad texts."""
        if self.calibration is None:
            return np.ones(len(texts))
        found, low = [], 0
        ends = np.cumsum([len(t or "") for t in texts]) // _CHARS_AT_ONCE
        for high in [*(np.flatnonzero(np.diff(ends)) + 1), len(texts)]:
            if high > low:
                found.append(self.calibration(self.raw(texts[low:high])))
            low = high
        return np.concatenate(found) if found else np.zeros(0)


def train(rows: pd.DataFrame, share: float, steps: int = 200, rate: float = 0.05) -> LineChain:
    """Train on ``rows`` (``text``, ``label``); a quarter of them is kept for calibration.

    Without documents of both classes the model scores every text 1.
    """
    kept = labelled.set_aside(rows)
    learn, held_out = rows[~kept], rows[kept]
    if learn["label"].nunique() < 2 or held_out["label"].nunique() < 2:
        return LineChain(np.zeros((0, 0)), np.zeros(1), np.zeros((2, 2)))
    features, _, counts = line_features(learn["text"].tolist())
    edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
    model = LineChain(edges, np.zeros(3 * (len(edges) * BINS + 1)), np.zeros((2, 2)))
    at = model.bins(features, counts)
    label = np.repeat(learn["label"].to_numpy(), counts)
    inner = np.bincount(learn["label"], weights=counts - 1, minlength=2)
    # Every document counts alike, however many lines it has.
    weight = np.repeat(1 / counts, counts)
    moments = [np.zeros_like(model.weights), np.zeros_like(model.weights)]
    for step in range(1, steps + 1):
        good, pairs = model.marginals(model.weights[at].sum(axis=1), counts)
        slope = np.bincount(at.ravel(), np.repeat((good - label) * weight, at.shape[1]), len(model.weights)) / len(learn)
        slope += 1e-4 * model.weights
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        model.weights -= rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        model.pairs -= rate * ((pairs - np.diag(inner)) / max(1, inner.sum()) + 0.05 * model.pairs)
    raw = model.raw(held_out["text"].tolist())
    model.calibration = labelled.Calibration.fit(raw, held_out["label"].to_numpy(), share)
    return model


def fit(documents: DataFrame, labels: DataFrame) -> LineChain:
    """Learn from ``documents`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``quality``).

    See ``labelled.sample`` for the bound on what is learned from.
    """
    return train(labelled.sample(documents, labels, "quality"), labelled.share_of_ones(labels, "quality"))


def score(documents: DataFrame, model: LineChain, to: str = "quality") -> DataFrame:
    """``documents`` with column ``to``: the quality of each whole text, 0 to 1.

    A null or empty text is one empty line; rows and other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(shared.value.score(part.tolist()))

    return documents.withColumn(to, scored(F.col("text").cast("string")))
