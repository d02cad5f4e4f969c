"""Finding licence notices in texts, whole or lightly edited.

Sixteen MinHash values of a notice name shingles of it that are looked up in every text. Where
one stands, the exact share of the notice's word shingles decides, in overlapping windows
twice as long as the notice, so each occurrence lies wholly inside one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.near import hashed_words
from marquee.llm.weighted_dedup import mixed, shingle_hashes

_TEXTS = Path(__file__).parent / "licenses"
#: Public licence notices as authors are told to write them, licence titles, and whole licence texts.
#: A long text is only there if its close relatives are too; others are known by title.
NOTICES: dict[str, str] = json.loads((_TEXTS / "notices.json").read_text("utf-8")) | {
    f"{path.stem} (text)": path.read_text("utf-8") for path in sorted(_TEXTS.glob("*.txt"))
}

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: MinHash values of a notice. A copy that holds 0.8 of its shingles lacks all of these once in 10**11 times.
VALUES = 16
#: What parts words: everything but letters and digits, so layout and marks do not matter.
_BETWEEN = r"[^\p{L}\p{N}]+"

_SEEDS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64))


class _Match(NamedTuple):
    """Shingles of one notice found in one window of a text."""

    notice: int
    share: float
    word: int
    places: np.ndarray
    found: np.ndarray


class _Notices:
    """The shingles of all notices, and which of them to look up."""

    def __init__(self, words: Mapping[str, list[int]]) -> None:
        hashed = {name: np.unique(shingle_hashes(np.array(w, np.int64).view(np.uint64), SHINGLE_WORDS)) for name, w in words.items()}
        self.names = [name for name, s in hashed.items() if len(s)]
        self.shingles = [hashed[name] for name in self.names]
        self.holders: dict[int, list[int]] = {}
        for notice, s in enumerate(self.shingles):
            for key in {int(s[mixed(s ^ seed).argmin()]) for seed in _SEEDS}:
                self.holders.setdefault(key, []).append(notice)
        self.keys = np.array(sorted(self.holders), np.uint64)

    def matches(self, shingles: np.ndarray) -> list[_Match]:
        """Every window of a text that holds enough of a notice."""
        if not len(self.keys):
            return []
        near = self.keys[np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)]
        met = {notice for key in set(shingles[near == shingles].tolist()) for notice in self.holders[key]}
        matches = []
        for notice in sorted(met):
            wanted = self.shingles[notice]
            size = len(wanted)
            places = np.flatnonzero(np.isin(shingles, wanted))
            blocks = np.unique(places // size)
            for block in np.union1d(blocks, np.maximum(blocks - 1, 0)).tolist():
                low, high = np.searchsorted(places, [block * size, (block + 2) * size])
                if high - low >= CONTAINED * size:
                    found = np.unique(shingles[places[low:high]])
                    if len(found) / size >= CONTAINED:
                        matches.append(_Match(notice, len(found) / size, block * size, places[low:high], found))
        return matches

    def best(self, shingles: np.ndarray) -> dict[str, tuple[float, int]]:
        """Best share found of every notice in one text, and the word where its window starts."""
        best: dict[str, tuple[float, int]] = {}
        matches = self.matches(shingles)
        for match in matches:
            name = self.names[match.notice]
            if match.share > best.get(name, (0.0, 0))[0] and not any(self._explains(other, match) for other in matches):
                best[name] = (match.share, match.word)
        return best

    def _explains(self, other: _Match, match: _Match) -> bool:
        """Whether a notice of similar length matches better at the same place and has all that was found of this one."""
        mine, its = self.shingles[match.notice], self.shingles[other.notice]
        return (
            (other.share, len(its)) > (match.share, len(mine))
            and other.notice != match.notice
            and 2 * len(mine) >= len(its)
            and other.places[0] <= match.places[-1]
            and match.places[0] <= other.places[-1]
            and bool(np.isin(match.found, its).all())
        )


def find_notices(documents: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """Licence notices in the whole texts of ``documents`` (``doc_id``, ``text``).

    One row per document and notice of which at least 0.8 of the five-word shingles stand
    together: ``doc_id``, ``license``, ``share`` (the best found) and ``word``, where that window
    starts (from 0). Of notices that differ in a few words, only the one that matches a place best is
    reported there; a notice that contains one of less than half its length reports both. Case and
    punctuation do not count. Null, empty and unlicensed texts give no rows; repeated rows repeat theirs; other
    columns are ignored. ``notices`` names the wordings to seek; each should have five words.
    """
    spark = documents.sparkSession
    named = spark.createDataFrame(list((notices or NOTICES).items()), "name string, text string")
    hashes = named.select("name", hashed_words(F.lower("text"), _BETWEEN).alias("words")).collect()
    known = _Notices({row["name"]: row["words"] for row in hashes})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            ends, words = np.asarray(lists.offsets), np.asarray(lists.values).view(np.uint64)
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                shingles = shingle_hashes(words[ends[i] : ends[i + 1]], SHINGLE_WORDS)
                if len(shingles):
                    for name, (share, word) in sorted(known.best(shingles).items()):
                        rows.append({"doc_id": doc, "license": name, "share": share, "word": word})
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)

    words = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), hashed_words(F.lower(F.col("text").cast("string")), _BETWEEN).alias("words")
    )
    return words.mapInArrow(scan, "doc_id long, license string, share double, word long")


_FOUND = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("share", pa.float64()), ("word", pa.int64())])
