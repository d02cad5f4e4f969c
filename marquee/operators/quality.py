"""Data-quality checks.

Row-level operators return the violating rows (or values) as DataFrames.  The
summary form returns one row per check, ``(table_name, column_name,
check_name, failures)``, for a whole table or for each date of it.  It reads every
relation once: rows turn into short entries (violations, and the keys that uniqueness and
relationship checks need), and the entries of all relations share one shuffle, after a
map-side pre-aggregation by key.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "failures"]


class QualityGateError(RuntimeError):
    """Raised when a gate check fails; publishing must not happen."""


# -- row-level operators ------------------------------------------------------------


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``failures``, the number of null rows."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot_counts(counts, columns).select("column_name", "failures")


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values held by more than one row (rows with a null key part are ignored)."""
    keyed = df.where(_all_not_null(columns))
    return (
        keyed.groupBy(*columns)
        .agg(F.count("*").cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, table_name: str, column: str, values: list[str]) -> DataFrame:
    """Values outside the accepted list, with their row counts; nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return bad.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count("*").cast("bigint").alias("occurrences")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "value",
        "occurrences",
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, count_name: str = "rows"
) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows holding each.

    The child is first reduced to one row per key (partial aggregation happens
    map-side), so only distinct keys meet the parent in the anti join.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count("*").cast("bigint").alias(count_name)
    )
    parents = parent.select(F.col(parent_column).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()
    )
    return keys.join(parents, F.col(column) == F.col("__parent_key"), "left_anti")


def check_null_keys(calendar: DataFrame, columns=("game_id", "game_name", "release_bucket")) -> DataFrame:
    """One row: the number of calendar rows missing any of the key columns."""
    missing = None
    for c in columns:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    return calendar.agg(F.count_if(missing).cast("bigint").alias("null_key_rows"))


# -- summary form ---------------------------------------------------------------------


def _all_not_null(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def _unpivot_counts(counts: DataFrame, columns: list[str]) -> DataFrame:
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("failures"))
                    for c in columns
                ]
            )
        )
    )


@dataclass
class TableChecks:
    """The checks declared on one relation."""

    table_name: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, list[str]] = field(default_factory=dict)
    #: column -> (parent relation name, parent column)
    relationships: dict[str, tuple[str, str]] = field(default_factory=dict)
    #: columns of which none may be null; counts the rows, under column ``*``
    null_keys: list[str] = field(default_factory=list)
    non_empty: bool = False


class _Entries:
    """What each relation's rows contribute, and where each check finds its count.

    Entries belong to numbered domains: one per violation, and one per key column
    that is unique or refers or is referred to.  ``owner`` marks the column's own rows;
    others carry the number of the relationship that they are children in.
    """

    def __init__(self, specs: list[TableChecks]) -> None:
        self.by_table: dict[str, list[Column]] = defaultdict(list)
        self.domains: dict[object, int] = {}
        self.checks: list[Column] = []
        self.children = 0
        for spec in specs:
            for c in spec.not_null:
                self._violation(spec.table_name, c, "not_null", F.col(c).isNull())
            for c, values in spec.accepted_values.items():
                self._violation(spec.table_name, c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(values))
            if spec.null_keys:
                self._violation(spec.table_name, "*", "null_keys", ~_all_not_null(spec.null_keys))
            if spec.non_empty:
                domain = self._owned(spec.table_name, None)
                self._check(spec.table_name, "*", "non_empty", F.when(_found(domain, "rows") > 0, 0).otherwise(1))
            for c in spec.unique:
                self._check(spec.table_name, c, "unique", _found(self._owned(spec.table_name, c), "repeated"))
            for c, parent in spec.relationships.items():
                domain = self._owned(*parent)
                self.by_table[spec.table_name].append(F.when(F.col(c).isNotNull(), _entry(domain, F.col(c), False, self.children)))
                self._check(spec.table_name, c, "relationships", _found(domain, f"orphans_{self.children}"))
                self.children += 1

    def _check(self, table: str, column: str, name: str, failures: Column) -> None:
        place = [F.lit(v).alias(k) for v, k in zip((table, column, name), CHECK_COLUMNS)]
        self.checks.append(F.struct(*place, failures.cast("bigint").alias("failures")))

    def _violation(self, table: str, column: str, name: str, violated: Column) -> None:
        domain = self.domains.setdefault((table, column, name), len(self.domains))
        self.by_table[table].append(F.when(violated, _entry(domain, F.lit(None), True, -1)))
        self._check(table, column, name, _found(domain, "rows"))

    def _owned(self, table: str, column: str | None) -> int:
        if (table, column) not in self.domains:
            self.domains[table, column] = len(self.domains)
            key = F.lit(None) if column is None else F.col(column)
            self.by_table[table].append(_entry(self.domains[table, column], key, True, -1))
        return self.domains[table, column]


def _entry(domain: int, key: Column, owner: bool, child: int) -> Column:
    return F.struct(
        F.lit(domain).alias("domain"), key.cast("string").alias("key"), F.lit(owner).alias("owner"), F.lit(child).alias("child")
    )


def _found(domain: int, measure: str) -> Column:
    return F.coalesce(F.col("found")[F.lit(domain)][measure], F.lit(0))


def run_checks(specs: list[TableChecks], relations: dict[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """Failure counts of all checks of ``specs``, one row per check, with a ``passed`` flag.

    Not-null, accepted-value and null-key checks count the violating rows, uniqueness the
    distinct non-null values held by more than one row, relationships the child rows whose
    key has no parent; ``non_empty`` is 1 for a relation without rows.  With ``by``, every
    relation is checked for each value of those columns apart, as if it held no other rows;
    values that no relation has a row for are not reported.
    """
    entries = _Entries(specs)
    rows = reduce(
        DataFrame.unionByName,
        (
            relations[name].select(*by, F.explode(F.array_compact(F.array(*own))).alias("e")).select(*by, "e.*")
            for name, own in entries.by_table.items()
        ),
    )
    children = range(entries.children)
    keyed = rows.groupBy(*by, "domain", "key").agg(
        F.count_if("owner").alias("own"), *[F.count_if(F.col("child") == i).alias(f"child_{i}") for i in children]
    )
    totals = keyed.groupBy(*by, "domain").agg(
        F.sum("own").alias("rows"),
        F.count_if((F.col("own") > 1) & F.col("key").isNotNull()).alias("repeated"),
        *[F.sum(F.when(F.col("own") == 0, F.col(f"child_{i}")).otherwise(0)).alias(f"orphans_{i}") for i in children],
    )
    measures = F.struct("rows", "repeated", *[f"orphans_{i}" for i in children])
    # One short row per domain: a few dozen for each group.
    found = totals.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("domain", measures))).alias("found"))
    return with_passed(found.select(*by, F.inline(F.array(*entries.checks))))


def with_passed(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("failures") == 0)
