"""Token ids of many texts, encoding each distinct space-separated piece once."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Sequence
from itertools import chain, compress, islice

import numpy as np

#: Pieces kept at once; the store starts afresh beyond it, which only costs time.
KEPT_PIECES = 700_000

#: Letters whose case and composition every Unicode version treats alike.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = "!-/:-@\\[-`{-~"
#: Pieces of these letters, digits, marks and single line ends, without contractions: simple rules part them.
_PLAIN = re.compile(f"(?:[!-&(-~{_LETTERS}]|(?<=[!-&(-~{_LETTERS}])\n(?!\n))+")
#: The runs that byte-level vocabularies, and those of words, part such pieces into; the mark \1 ends a piece.
_BYTE_RUNS = re.compile(f" ?[{_LETTERS}]+| ?[{_MARKS}]+| ?[0-9]+|[\1\n]")
_WORD_RUNS = re.compile(f"[{_LETTERS}]+|[{_MARKS}]+|[0-9]|\1")

#: How vocabularies write bytes: visible ones as themselves, the others from U+0100 on. A return parts runs here.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_WRITTEN = "".join(chr(b if b in _VISIBLE or b == ord("\r") else 0x100 + _HIDDEN.index(b)) for b in range(256))

#: What makes a text unfit for piecewise encoding: white space before a space (the
#: vocabulary splits such runs by what follows) and the two marks used below.
_WHITE = [c for c in map(chr, [*range(0x3001), 0xFEFF]) if c.isspace()]
_ODD = [f"{c} " for c in _WHITE] + ["\x00", "\x01"]
_ODD_ASCII = [run for run in _ODD if run.isascii()]

_ENCODERS: dict[str, "PieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "PieceEncoder":
    """This process's encoder of one vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


class _Numbered(dict):
    """Numbers each new key in order of arrival."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PieceEncoder:
    """Encodes whole texts with the same ids as a direct call of the tokenizer.

    Both kinds of vocabulary that it takes (byte-level, and words without white
    space) split a text before every space that follows a visible character, and
    merge nothing across a split. So the ids of a text are those of its pieces in
    order, and each distinct piece is encoded once. Pieces of common characters are
    parted here and go straight to the vocabulary's merges, past the tokenizer's own
    normalizing and splitting. Texts with longer runs of white space are encoded in one go.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.keeps_spaces = self._direct([" "])[0].size > 0
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Numbered()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _direct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts encoded one by one, in a row, and how many belong to each."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def _merged(self, plain: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain pieces that follow a space, from one call for all of them."""
        text = "".join(f" {piece}\1" for piece in plain)
        runs = _BYTE_RUNS.findall(text) if self.keeps_spaces else _WORD_RUNS.findall(text.lower())
        text, _ = codecs.charmap_decode("\r".join(runs).encode(), "strict", _WRITTEN)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = ids == ids[-1]
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _learn(self, before: int) -> None:
        """Encode the pieces numbered since ``before``; a leading \\0 marks a text's first piece, which follows no space."""
        new = list(islice(self.pieces, before, None))
        plain = np.array([_PLAIN.fullmatch(piece) is not None for piece in new])
        parts = [self._merged(list(compress(new, plain)))] if plain.any() else []
        if not plain.all():
            parts.append(self._direct([p[1:] if p[:1] == "\0" else f" {p}" for p in compress(new, ~plain)]))
        counts = np.concatenate([c for _, c in parts])
        starts = len(self.ids) + np.cumsum(counts) - counts
        order = np.argsort(np.argsort(~plain, kind="stable"))
        self.ids = np.concatenate([self.ids, *(x for x, _ in parts)])
        self.starts = np.concatenate([self.starts, starts[order]])
        self.lengths = np.concatenate([self.lengths, counts[order]])

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text; null is an empty text."""
        texts = [t or "" for t in texts]
        odd = [i for i, t in enumerate(texts) if any(map(t.__contains__, _ODD_ASCII if t.isascii() else _ODD))]
        unfit = set(odd)
        split = [[] if i in unfit else f"\0{t}".split(" ") for i, t in enumerate(texts)]
        if len(self.pieces) > KEPT_PIECES:
            self._forget()
        before = len(self.pieces)
        sizes = np.array([len(s) for s in split], np.int64)
        numbers = np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        if len(self.pieces) > before:
            self._learn(before)
        lengths = self.lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], lengths) + np.arange(ends[-1])]
        edges = ends[np.concatenate([[0], np.cumsum(sizes)])]
        counts = np.diff(edges)
        if odd:
            whole, counts[odd] = self._direct([texts[i] for i in odd])
            ids = np.insert(ids, np.repeat(edges[odd], counts[odd]), whole)
        return ids, counts
