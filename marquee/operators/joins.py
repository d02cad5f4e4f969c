"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

#: Largest row count of a narrow key table that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def semi_join_checked(big: DataFrame, keys: DataFrame, on: str | list[str], row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys`` (a left semi join).

    ``keys`` is checkpointed to the shared folder and counted; it is broadcast
    only when that count is within ``row_limit``, otherwise both sides are
    shuffled on the key.  Either way ``big`` is never collected.
    """
    shared_dir(keys.sparkSession)
    stored = keys.checkpoint(eager=True)
    small_enough = stored.count() <= row_limit
    side = F.broadcast(stored) if small_enough else stored
    return big.join(side, on, "left_semi")
