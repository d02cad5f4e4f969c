"""What the text classifiers share: a bounded labelled sample, and calibration of raw scores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of each class that a classifier learns from, and characters of the longest.
PER_CLASS, LONGEST = 2500, 20_000
#: The score from which a text counts as class 1.
CUT = 0.7


def sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS, longest: int = LONGEST) -> pd.DataFrame:
    """At most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Returns ``text``, ``lang`` and ``label`` (0 or 1). Labels without a document, null labels and
    texts that are null or over ``longest`` characters are left out. This is all that training sees.
    """
    marked = labels.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")
    )
    order = F.xxhash64(F.lit(3), "doc_id")
    chosen = reduce(DataFrame.union, (marked.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where(F.length("text") <= longest)
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.sort_values("doc_id", ignore_index=True)[["text", "lang", "label"]]


def set_aside(rows: pd.DataFrame) -> np.ndarray:
    """Marks every fourth row of each class: these calibrate a model and do not train it."""
    return (rows.groupby("label").cumcount() % 4 == 3).to_numpy()


def best_cut(raw: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The raw score that parts the classes with the least weight on the wrong side, mid-gap."""
    order = np.argsort(raw)
    raw, wrong = raw[order], np.where(label[order] == 1, weight[order], -weight[order])
    errors = np.concatenate([[0.0], np.cumsum(wrong)])
    edges = np.concatenate([[raw[0] - 1], raw, [raw[-1] + 1]])
    gaps = np.flatnonzero((errors <= errors.min() + 1e-9) & (np.diff(edges) > 0))
    widest = gaps[np.argmax(np.diff(edges)[gaps])] if len(gaps) else int(np.argmin(errors))
    return float((edges[widest] + edges[widest + 1]) / 2)


@dataclass
class Calibration:
    """Maps raw scores to 0..1 so that the best cut between the classes lies at ``CUT``."""

    cut: float
    slope: float

    @classmethod
    def fit(cls, raw: np.ndarray, label: np.ndarray, share: float) -> "Calibration":
        """``share``: how many of all labelled documents have label 1, whatever the sample has."""
        ones = max(1, int(label.sum()))
        weight = np.where(label == 1, share / ones, (1 - share) / max(1, len(label) - ones))
        cut = best_cut(raw, label, weight)
        slope, best = 1.0, np.inf
        for scale in 2.0 ** np.arange(-4, 6):
            z = scale * (raw - cut) + np.log(CUT / (1 - CUT))
            loss = float((weight * np.logaddexp(0, np.where(label == 1, -z, z))).sum())
            slope, best = (scale, loss) if loss < best else (slope, best)
        return cls(cut, slope)

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (raw - self.cut) + np.log(CUT / (1 - CUT)), -500, 500)))


def share_of_ones(labels: DataFrame, label: str) -> float:
    """The part of all labels that is 1; 0 without labels."""
    return float(labels.agg(F.coalesce(F.avg((F.col(label) == 1).cast("double")), F.lit(0.0))).first()[0])
