"""Written intermediate results, and joins that broadcast only a side of checked size."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir

#: Rows a joined side may have to be broadcast; beyond it the join shuffles.
BROADCAST_ROWS = 500_000


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared folder and return what was written.

    Later steps read the files, so costly work runs once and a lost executor
    costs its unfinished tasks only.
    """
    path = f"{new_run_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_small(rows: DataFrame, side: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join a staged ``side`` whose rows are a few numbers or short lists each.

    A counted side of at most ``BROADCAST_ROWS`` is broadcast, so the large rows
    stay where they are; a larger one is joined by shuffling. The result is the same.
    """
    if side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return rows.join(side, on, how)


def text_slices(batches, chars: int = 4_000_000):
    """Cut Arrow batches into runs of rows with about ``chars`` bytes of ``text`` each.

    Bounds what a Python worker holds at once however long the texts of a batch are;
    a single longer text makes a run of its own.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0))
        runs = np.cumsum(sizes, dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
