"""Exact top-k search by inner product with vector-approximation files.

Each vector is kept twice: as one-byte cells for scanning and as exact integers. Cells bound
every score from both sides. A first pass over cells alone finds, for each query, a score
that k vectors surely reach; a second pass reads exact vectors in order of their upper bound
and stops when no bound reaches the k-th best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import stage

SCALE = 256
#: Vectors per block: a task compares one block of queries with one block of vectors.
BLOCK = 2048

_BLOCKS = "width int, ids array<long>, shifts binary, cells binary, exact binary"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vec``: every component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    vec = F.col("embedding").cast("array<double>")
    usable = vec.isNotNull() & F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(vec, lambda x: F.floor(x * scale)).alias("vec")
    )


def _pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather vectors of one width into blocks of cells and exact values."""
    for part in parts:
        for width, rows in part.groupby(part["vec"].map(len)):
            for at in range(0, len(rows), BLOCK):
                some = rows.iloc[at : at + BLOCK]
                exact = np.array(some["vec"].tolist(), np.int64).reshape(len(some), width)
                largest = np.maximum(exact.max(axis=1, initial=0), -exact.min(axis=1, initial=0) - 1)
                shifts = np.maximum(0, np.array([int(x).bit_length() for x in largest], np.int64) - 7)
                cells = (exact >> shifts[:, None]).astype(np.int8)
                yield pd.DataFrame(
                    {
                        "width": [width],
                        "ids": [some["vec_id"].to_numpy()],
                        "shifts": [shifts.astype(np.uint8).tobytes()],
                        "cells": [cells.tobytes()],
                        "exact": [exact.tobytes()],
                    }
                )


def _bounds(queries: np.ndarray, row) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every query with every vector of a block."""
    shifts = np.frombuffer(row.shifts, np.uint8).astype(np.int64)
    cells = np.frombuffer(row.cells, np.int8).reshape(len(shifts), row.width)
    base = (queries.astype(np.float64) @ cells.T.astype(np.float64)) * 2.0**shifts
    spread = 2.0**shifts - 1
    # What rounding of large scores may add.
    slack = np.abs(base) * 2.0**-40
    up = np.maximum(queries, 0).sum(axis=1, dtype=np.float64)[:, None] * spread
    down = np.minimum(queries, 0).sum(axis=1, dtype=np.float64)[:, None] * spread
    return base + down - slack, base + up + slack


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries`` the ``k`` highest-scoring other rows of ``vectors``.

    Both have ``vec_id`` and integer ``vec`` (see ``integer_vectors``). Scores are exact integer
    inner products; equal scores rank by smaller ``vec_id``. Only vectors of a query's own length
    are compared; a query with fewer than ``k`` candidates gets all of them. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; no queries or no vectors give no rows.
    """
    packed = stage(vectors.select("vec_id", "vec").mapInPandas(_pack, _BLOCKS), "cells")
    asked = stage(queries.select("vec_id", "vec").mapInPandas(_pack, _BLOCKS), "queries")
    asked = stage(
        asked.select("width", F.col("ids").alias("query_ids"), F.col("exact").alias("query"), F.expr("uuid()").alias("asked")), "asked"
    )

    def first_pass(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                wanted = np.frombuffer(row.query, np.int64).reshape(len(row.query_ids), row.width)
                low, _ = _bounds(wanted, row)
                low[np.asarray(row.query_ids)[:, None] == np.asarray(row.ids)] = -np.inf
                best = -np.sort(-low, axis=1)[:, :k]
                yield pd.DataFrame({"query_id": np.repeat(row.query_ids, best.shape[1]), "low": best.ravel()})

    def second_pass(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                ids, exact = np.asarray(row.ids), np.frombuffer(row.exact, np.int64).reshape(-1, row.width)
                wanted = np.frombuffer(row.query, np.int64).reshape(len(row.query_ids), row.width)
                reach = np.asarray(row.reach, np.float64)
                _, high = _bounds(wanted, row)
                high[np.asarray(row.query_ids)[:, None] == ids] = -np.inf
                for i in np.flatnonzero((high >= reach[:, None]).any(axis=1)):
                    near = np.flatnonzero((high[i] >= reach[i]) & (high[i] > -np.inf))
                    near = near[np.argsort(-high[i, near])]
                    scores, seen = np.zeros(0, np.int64), 0
                    while seen < len(near):
                        # Read on while a bound still reaches the k-th best score.
                        if seen >= k and high[i, near[seen]] < -np.partition(-scores, k - 1)[k - 1]:
                            break
                        more = near[seen : seen + 4 * k]
                        scores = np.concatenate([scores, exact[more] @ wanted[i]])
                        seen += len(more)
                    found = near[:seen]
                    order = np.lexsort((ids[found], -scores))[:k]
                    yield pd.DataFrame({"query_id": row.query_ids[i], "vec_id": ids[found][order], "score": scores[order]})

    # Every block of queries meets every block of vectors of its width: vectors are dealt
    # into slots, and each slot gets a copy of the queries. These copies are merged, as a
    # broadcast would gather all of them in one place.
    slots = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = packed.withColumn("slot", F.pmod(F.hash("ids"), F.lit(slots)))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")
    cells = packed.select("width", "slot", "ids", "shifts", "cells")
    lows = asked.select("*", everywhere).hint("merge").join(cells, ["width", "slot"]).select("width", "query_ids", "query", "ids", "shifts", "cells")
    lows = lows.mapInPandas(first_pass, "query_id long, low double").where(F.col("low") > float("-inf"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("low"))).alias("place")
    best = lows.select("query_id", "low", place).where(F.col("place") <= k)
    best = best.where(F.col("place") == k).select("query_id", F.col("low").alias("reach"))
    singles = asked.select("asked", F.posexplode("query_ids").alias("at", "query_id"))
    reaches = singles.join(best, "query_id", "left")
    reaches = reaches.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("reach", F.lit(float("-inf"))).alias("reach")))).alias("reach"))
    asked = asked.hint("merge").join(reaches.select("asked", F.col("reach.reach").alias("reach")), "asked")
    found = asked.select("*", everywhere).hint("merge").join(packed, ["width", "slot"]).select("width", "query_ids", "query", "reach", "ids", "shifts", "cells", "exact")
    found = found.mapInPandas(second_pass, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", place, "vec_id", "score").where(F.col("rank") <= k)
