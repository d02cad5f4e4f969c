"""Every job that has reference SQL returns exactly what the SQL returns (DuckDB, same tables)."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from marquee.plans import check_jobs, load_jobs, page_jobs, snapshot_jobs, sql
from marquee.sources import tables

JOB_MODULES = [snapshot_jobs, page_jobs, load_jobs, check_jobs]
ORACLE = sql.oracle_queries()


def job(name: str):
    return next(getattr(m, name) for m in JOB_MODULES if hasattr(m, name))


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, tables_root) -> str:
    return f"{tables_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in (tables.GAME_SNAPSHOTS, tables.CATALOG_PAGES, tables.LOAD_RUNS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables.table_path(tables_dir, name)}')")
    yield con
    con.close()


def test_every_sql_has_a_job():
    for name in ORACLE:
        assert callable(job(name)), name


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_job_matches_sql(spark, tables_dir, duck, name):
    df = job(name)(spark, tables_dir)
    rel = duck.sql(ORACLE[name])
    assert df.columns == rel.columns
    assert _rows(df.collect()) == _rows(rel.fetchall())
