"""Token counts of whole texts without encoding most of their words.

A byte-level vocabulary never merges across the pieces that its pattern cuts a text
into. Before any text is read, every vocabulary string is encoded by itself; those that
come out as one token are known to count one wherever they are a whole piece. Pieces
found among them are counted straight away, and only the others are merged, each
distinct one once.
"""

from __future__ import annotations

import os
import re
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern by which byte-level vocabularies cut texts into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Blocks (Latin to Cyrillic, Hebrew and Arabic letters, punctuation, currency, kana, common Han,
#: Hangul) that every Unicode version classes alike; the tokenizer may know an older one.
_SURE = [
    (0x0000, 0x0377), (0x0400, 0x052F), (0x05D0, 0x05EA), (0x0620, 0x064A), (0x2000, 0x2064), (0x20A0, 0x20BF),
    (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3),
]
_UNSURE = re.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in _SURE) + "]")

#: Characters of merged pieces that a worker keeps; it starts afresh beyond, which only costs time.
_KEPT_CHARS = 10_000_000
_CHARS_AT_ONCE = 2_000_000

_COUNTERS: dict[str, "TokenCounter"] = {}


class TokenCounter:
    """Counts tokens as the tokenizer in a file gives them, special strings in texts included."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self._whole_tokens()
        self.merged: dict[str, int] = {}
        self._kept = 0

    def _whole_tokens(self) -> frozenset[str]:
        """The vocabulary strings that encode, alone, as their own single token."""
        ids = sorted(self.tokenizer.get_vocab(with_added_tokens=False).values())
        strings = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return frozenset(s for i, s, e in zip(ids, strings, encoded) if e.ids == [i] and s not in self.special)

    def _merge(self, pieces: set[str]) -> None:
        """Learn the token counts of pieces not met before."""
        if self._kept > _KEPT_CHARS:
            self.merged, self._kept = {}, 0
        new = list(pieces - self.merged.keys())
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.merged.update((piece, len(e.ids)) for piece, e in zip(new, encoded))
        self._kept += sum(map(len, new))

    def _count_some(self, texts: list[str]) -> list[int]:
        cut = [PIECES.findall(text) for text in texts]
        others = [list(filterfalse(self.whole.__contains__, pieces)) for pieces in cut]
        known = set(chain.from_iterable(others))
        if not known <= self.merged.keys():
            # A fresh start forgets old pieces, so all pieces of these texts are offered.
            self._merge(known)
        return [len(p) - len(o) + sum(map(self.merged.__getitem__, o)) for p, o in zip(cut, others)]

    def _is_plain(self, text: str) -> bool:
        return (text.isascii() or not _UNSURE.search(text)) and not any(s in text for s in self.special)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; null is an empty text.

        Texts with a special string or with rare characters are encoded in one go.
        """
        counts = np.zeros(len(texts), np.int64)
        plain, size = [], 0
        for i, text in enumerate(texts):
            if text and not self._is_plain(text):
                counts[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            elif text:
                plain.append(i)
                size += len(text)
            if plain and (size > _CHARS_AT_ONCE or i == len(texts) - 1):
                counts[plain] = self._count_some([texts[j] for j in plain])
                plain, size = [], 0
        return counts


def counter(path: str) -> TokenCounter:
    """This process's counter for one vocabulary file, kept between tasks."""
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


def add_token_counts(documents: DataFrame, path: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``path`` names a byte-level vocabulary of the tokenizers library, readable on every
    executor. Rows and other columns stay, repeated rows too; columns of the three names are
    replaced. Null and empty texts have no tokens. Each whole text is counted, however long.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(path).count(texts.tolist()))

    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.withColumns({"n_bytes": F.octet_length(content).cast("long"), "n_tokens": tokens(content)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
