"""How likely an announced release date is to be missed, learned from dates that came due.

Dates announced far ahead and titles that have moved before are missed more often. Titles are
classed by both, and the share of missed dates in a class, drawn towards that of its lead time
where examples are few, is the risk. All of it is counted in one pass over the history by title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Last day of each band of lead times; announcements further ahead are not scored.
LEADS = (7, 14, 21, 30, 45, 60, 75, 90)
#: Moves from which titles are classed together, and examples that a prior share weighs.
MOST_MOVES, PRIOR = 3, 20
CLASSES = [(lead, moves) for lead in range(len(LEADS)) for moves in range(MOST_MOVES + 1)]


def announcements(history: DataFrame) -> DataFrame:
    """Every near-term release date a title was listed with, and whether it was missed.

    ``lead`` is the band of days ahead, ``moves`` how often the title's date had changed before.
    ``settled_on`` is the first date on which the title is listed once the day has come; it was
    ``missed`` if the release then lies later or has no date. Both are null while that is open.
    """
    by_date = Window.partitionBy("game_id").orderBy("snapshot_date")
    before = F.lag(F.struct("released")).over(by_date)
    moved = before.isNotNull() & ~before["released"].eqNullSafe(F.col("released"))
    rows = history.select("game_id", "snapshot_date", "released", moved.cast("int").alias("moved"))
    moves = F.sum("moved").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("moves", F.least(moves, F.lit(MOST_MOVES)).cast("int"))
    # A title has at most one row for each snapshot date.
    titles = rows.groupBy("game_id").agg(F.collect_list(F.struct("snapshot_date", "released", "moves")).alias("rows"))
    listed = titles.select("game_id", "rows", F.explode("rows").alias("at")).select("game_id", "rows", "at.*")
    days = F.date_diff("released", "snapshot_date")
    settled = F.array_min(F.filter("rows", lambda row: row["snapshot_date"] >= F.col("released")))
    return listed.where(days.between(1, LEADS[-1])).withColumn("settled", settled).select(
        "game_id",
        "snapshot_date",
        "released",
        _band(days).alias("lead"),
        "moves",
        F.col("settled.snapshot_date").alias("settled_on"),
        F.when(F.col("settled").isNotNull(), F.coalesce(F.col("settled.released") > F.col("released"), F.lit(True))).alias("missed"),
    )


def _band(days: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, LEADS)), lambda last: last < days))


def learn(settled: DataFrame) -> dict[tuple[int, int], float]:
    """The risk of each class of ``lead`` and ``moves``; empty without any settled announcement."""
    # At most one row per class.
    found = settled.groupBy("lead", "moves").agg(F.count_if("missed").alias("missed"), F.count("*").alias("n")).collect()
    counts = {(r["lead"], r["moves"]): (r["missed"], r["n"]) for r in found}
    if not counts:
        return {}

    def share(chosen, prior: float, weight: int = PRIOR) -> float:
        missed, n = (sum(column) for column in zip((0, 0), *chosen))
        return (missed + weight * prior) / (n + weight)

    overall = share(counts.values(), 0.0, 0)
    leads = [share([c for (lead, _), c in counts.items() if lead == band], overall) for band in range(len(LEADS))]
    return {c: share([counts.get(c, (0, 0))], leads[c[0]]) for c in CLASSES}


def _risk(risks: dict[tuple[int, int], float]) -> Column:
    """The learned risk of a row's class."""
    by_class = F.array(*(F.lit(risks.get(c)).cast("double") for c in CLASSES))
    return F.get(by_class, F.col("lead") * (MOST_MOVES + 1) + F.col("moves"))


def slip_risk(history: DataFrame, as_of: dt.date) -> DataFrame:
    """``miss_risk`` (0 to 1) of every release announced on ``as_of`` for the next 90 days.

    Only rows up to that date are used. The risk is null when no outcome is known by then.
    """
    known = announcements(history.where(F.col("snapshot_date") <= F.lit(as_of)))
    risks = learn(known.where("missed IS NOT NULL"))
    return known.where(F.col("snapshot_date") == F.lit(as_of)).select("game_id", "released", _risk(risks).alias("miss_risk"))


def held_out_error(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The error on announcements that were open a horizon earlier and are settled by ``as_of``.

    Risks are learned from what was settled by then. One row: ``announcements``, the mean squared
    error ``error``, and ``constant_error``, that of the share missed so far as the only guess.
    """
    known = announcements(history.where(F.col("snapshot_date") <= F.lit(as_of))).where("missed IS NOT NULL")
    earlier = F.lit(as_of - dt.timedelta(days=LEADS[-1]))
    learned = known.where(F.col("settled_on") <= earlier)
    guess = learned.agg(F.avg(F.col("missed").cast("int"))).first()[0]
    missed = F.col("missed").cast("int")
    return known.where(F.col("settled_on") > earlier).agg(
        F.count("*").alias("announcements"),
        F.avg(F.pow(missed - _risk(learn(learned)), F.lit(2))).alias("error"),
        F.avg(F.pow(missed - F.lit(guess).cast("double"), F.lit(2))).alias("constant_error"),
    )
