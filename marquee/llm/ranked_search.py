"""Ranked lexical search: the best documents of each query by summed term weights.

Documents are read once per block of queries, into lists of the blocks' terms with their
frequencies. The lists are then searched term at a time, the rarest term first. A document
gets an accumulator when a term first meets it. Once the terms still to come cannot lift a
new document to the k-th best partial score, no more accumulators are made, and the
remaining terms only add to those there are, so every score that is returned is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marquee.llm.staging import stage, text_slices

#: Bytes of query texts that are searched for in one pass over the documents.
BLOCK_BYTES = 4_000_000
#: Term occurrences (distinct in a document) that a worker searches at once.
_POSTINGS_AT_ONCE = 2_000_000

#: Term characters are ASCII letters and digits and everything beyond ASCII. In UTF-8 all bytes
#: beyond ASCII stay, so a text is cut into terms by turning every other byte into a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A to Z lower-cased; null has none."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """Queries in blocks of about ``BLOCK_BYTES`` of text, streamed to the driver one by one."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _postings(vocabulary: dict[bytes, int]):
    """Turns documents into their length and the numbers and frequencies of the terms asked for."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, lengths, numbers, counts = [], [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                found = terms(text)
                if found:
                    asked = Counter(filter(vocabulary.__contains__, found))
                    kept.append(at)
                    lengths.append(len(found))
                    numbers.append([vocabulary[t] for t in asked])
                    counts.append(list(asked.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(kept, pa.int64())),
                    pa.array(lengths, pa.int64()),
                    pa.array(numbers, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "length", "terms", "counts"],
            )

    return read


class _Lists:
    """The term lists of some documents, with what each occurrence adds per unit of weight."""

    def __init__(self, batches: list[pa.RecordBatch], documents: int, occurrences: int) -> None:
        rows = pa.Table.from_batches(batches)
        self.ids = rows.column("doc_id").to_numpy()
        lengths = rows.column("length").to_numpy()
        sizes = np.asarray(rows.column("terms").combine_chunks().value_lengths())
        holders = np.repeat(np.arange(len(self.ids)), sizes)
        counts = np.asarray(rows.column("counts").combine_chunks().flatten())
        terms = np.asarray(rows.column("terms").combine_chunks().flatten())
        norms = 75 + (25 * lengths * documents) // occurrences
        gains = (1_000_000_000 * counts) // (1000 * counts + 12 * norms[holders])
        order = np.argsort(terms, kind="stable")
        self.holders, self.gains = holders[order], gains[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.highest = np.maximum.reduceat(self.gains, self.starts) if len(order) else self.gains

    def of(self, asked: np.ndarray) -> list[tuple[int, slice] | None]:
        """The place and extent of each asked term's list; None if no document here holds it."""
        at = np.searchsorted(self.terms, asked)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == asked[found]
        return [(int(a), slice(self.starts[a], self.ends[a])) if f else None for a, f in zip(at, found)]

    def search(self, asked: np.ndarray, factors: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of all documents here that may be among the k best.

        ``asked`` are distinct terms, rarest first, ``factors`` their weight times their
        number in the query, ``reached`` a score that k other documents already have.
        """
        lists = [(*found, factor) for found, factor in zip(self.of(asked), factors.tolist()) if found and factor]
        still = np.cumsum([factor * int(self.highest[at]) for at, _, factor in lists][::-1])[::-1]
        scores = np.zeros(len(self.ids), np.int64)
        for done, (_, own, factor) in enumerate(lists):
            if still[done] < reached:
                break
            # A document with no accumulator yet starts from 0.
            scores[self.holders[own]] += factor * self.gains[own]
            # Before half of the bounds are spent, no partial score can exceed the rest.
            rest = still[done + 1] if done + 1 < len(lists) else 0
            if 0 < rest < still[0] - rest and len(scores) >= k:
                reached = max(reached, int(np.partition(scores, -k)[-k]))
        else:
            done = len(lists)
        survivors = np.flatnonzero(scores)
        for _, own, factor in lists[done:]:
            if not len(survivors):
                break
            place = np.searchsorted(self.holders[own], survivors)
            place[place == own.stop - own.start] = 0
            met = self.holders[own][place] == survivors
            scores[survivors[met]] += factor * self.gains[own][place[met]]
        return survivors, scores[survivors]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to smaller ids."""
    if len(ids) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _searcher(asked: list[tuple[int, np.ndarray, np.ndarray]], documents: int, occurrences: int, k: int):
    """Searches a task's documents for all queries of a block, keeping the k best of each."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > _POSTINGS_AT_ONCE:
                yield held
                held, size = [], 0
        if held:
            yield held

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {query: (none, none) for query, *_ in asked}
        for held in chunks(batches):
            lists = _Lists(held, documents, occurrences)
            for query, numbers, factors in asked:
                ids, scores = best[query]
                reached = int(scores[-1]) if len(scores) == k else 0
                places, found = lists.search(numbers, factors, k, reached)
                best[query] = _best(np.concatenate([ids, lists.ids[places]]), np.concatenate([scores, found]), k)
        for query, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_pandas(pd.DataFrame({"query": query, "doc_id": ids, "score": scores}))

    return search


def _search_block(documents: DataFrame, block: list[Row], k: int) -> DataFrame:
    """The k best documents for each query of one block, by its place in the block."""
    texts = [Counter(terms(row["text"])) for row in block]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*texts)))}
    rows = documents.select("doc_id", "text").mapInArrow(
        _postings(vocabulary), "doc_id long, length long, terms array<int>, counts array<long>"
    )
    postings = stage(rows, "term-lists")
    n, occurrences = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row per term of the block.
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    asked = []
    for query, counted in enumerate(texts):
        own = sorted((holding[vocabulary[t]], vocabulary[t], times) for t, times in counted.items() if vocabulary[t] in holding)
        factors = [times * term_weight(n, held) for held, _, times in own]
        asked.append((query, np.array([number for _, number, _ in own], np.int32), np.array(factors, np.int64)))
    return postings.where("doc_id IS NOT NULL").mapInArrow(_searcher(asked, n, occurrences, k), "query long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query, or all if fewer.

    ``documents`` has ``doc_id`` (an integer) and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns play no part. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``; equal scores rank by ascending ``doc_id``. A query's repeated terms count each time.

    Null, empty and term-less texts find nothing and are not found. Each row is a document or a
    query of its own: a repeated document row is found twice, a repeated ``item_id`` has one
    ranking per row. A null ``doc_id`` is never found, though its text counts for the weights.
    """
    found = []
    for block in _blocks(queries.select("item_id", "text")):
        best = _search_block(documents, block, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = best.select("query", place.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
        names = documents.sparkSession.createDataFrame(
            [(at, row["item_id"]) for at, row in enumerate(block)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}"
        )
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        empty = queries.select("item_id").limit(0)
        return empty.selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return reduce(DataFrame.union, found)
