"""The publishing gate and the full set of declared data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import models as M
from marquee.operators import quality as Q
from marquee.operators import ranking as R
from marquee.operators import snapshot as S
from marquee.plans import warehouse as W
from marquee.sources import tables

SEGMENTS = ["recent", "upcoming"]
STATUSES = ["running", "succeeded", "failed"]
BUCKETS = ["recent", "upcoming", "tba"]
GROUPS = [R.RECENT_GROUP, R.UPCOMING_GROUP]
DATES = ["snapshot_date", "window_start_date", "window_end_date"]

#: The checks the gate runs before anything is published.
GATE_CHECKS = [
    Q.TableChecks(
        "release_calendar",
        not_null=DATES + ["game_id", "game_name", "release_bucket", "primary_platform"],
        unique=["game_id"],
        accepted_values={"release_bucket": BUCKETS},
        relationships={"game_id": ("release_cohorts", "game_id")},
    ),
    Q.TableChecks(
        "top_titles",
        not_null=["title_group", "rank_in_group", "snapshot_date", "game_id", "game_name", "primary_platform"],
        accepted_values={"title_group": GROUPS},
        relationships={"game_id": ("release_calendar", "game_id")},
    ),
    Q.TableChecks(
        "game_platforms",
        not_null=["snapshot_date", "game_id", "platform_id", "platform_slug", "platform_name"],
        relationships={"game_id": ("latest_snapshot", "game_id")},
    ),
]


#: What the gate also asks of the calendar as a whole.
CALENDAR_CHECK = Q.TableChecks("release_calendar", null_keys=["game_id", "game_name", "release_bucket"], non_empty=True)


def _bridge_checks(name: str, prefix: str) -> Q.TableChecks:
    return Q.TableChecks(
        name,
        not_null=["snapshot_date", "game_id", f"{prefix}_id", f"{prefix}_slug", f"{prefix}_name"],
        relationships={"game_id": ("latest_snapshot", "game_id")},
    )


#: Every declared check, by relation (101 in all).
DECLARED_CHECKS = [
    Q.TableChecks(
        "raw_game_snapshots",
        not_null=DATES + ["run_id", "segment", "page_number", "game_id", "name"],
        accepted_values={"segment": SEGMENTS},
        relationships={"run_id": ("raw_load_runs", "run_id")},
    ),
    Q.TableChecks(
        "raw_load_runs",
        not_null=DATES + ["run_id", "started_at", "status"],
        unique=["run_id"],
        accepted_values={"status": STATUSES},
    ),
    Q.TableChecks(
        "latest_snapshot",
        not_null=DATES
        + ["run_id", "segment", "page_number", "game_id", "game_name", "is_tba"]
        + ["platforms_json", "genres_json", "stores_json"],
        unique=["game_id"],
        accepted_values={"segment": SEGMENTS},
        relationships={"run_id": ("ingestion_runs", "run_id")},
    ),
    _bridge_checks("game_platforms", "platform"),
    _bridge_checks("game_genres", "genre"),
    _bridge_checks("game_stores", "store"),
    Q.TableChecks(
        "ingestion_runs",
        not_null=DATES + ["run_id", "started_at", "status", "pages_fetched", "segments_fetched", "rows_loaded"],
        unique=["run_id"],
        accepted_values={"status": STATUSES},
    ),
    Q.TableChecks(
        "release_cohorts",
        not_null=DATES + ["game_id", "game_name", "is_tba", "release_bucket"],
        unique=["game_id"],
        accepted_values={"release_bucket": BUCKETS},
        relationships={"game_id": ("latest_snapshot", "game_id")},
    ),
    Q.TableChecks(
        "platform_summary",
        not_null=["snapshot_date", "game_id", "primary_platform", "platform_names"],
        unique=["game_id"],
        relationships={"game_id": ("latest_snapshot", "game_id")},
    ),
    Q.TableChecks(
        "genre_summary",
        not_null=["snapshot_date", "game_id", "genre_names"],
        unique=["game_id"],
        relationships={"game_id": ("latest_snapshot", "game_id")},
    ),
    GATE_CHECKS[0],
    GATE_CHECKS[1],
]


def gate_relations(raw: DataFrame, calendar: DataFrame | None = None, url_prefix: str = S.DEFAULT_URL_PREFIX) -> dict[str, DataFrame]:
    """The relations the gate reads, built from raw snapshot rows of one or more dates.

    The calendar feeds most checks and the top titles; unless a stored one is given, it is
    checkpointed so its JSON columns are parsed once.
    """
    calendar = calendar or M.release_calendar(raw, url_prefix).checkpoint(eager=True)
    return {
        "latest_snapshot": S.normalize_snapshot(raw, url_prefix),
        "release_cohorts": M.release_cohorts(raw, url_prefix),
        "release_calendar": calendar,
        "top_titles": R.top_titles(calendar),
        "game_platforms": M.game_platforms(raw),
    }


def gate_results(relations: dict[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """The gate's 26 checks: 24 column checks plus calendar non-empty and null keys."""
    return Q.run_checks([*GATE_CHECKS, CALENDAR_CHECK], relations, by)


def enforce_gate(results: DataFrame) -> list:
    """Collect the gate's result rows (26) and raise when any check failed."""
    return require_passed(results.collect())


def require_passed(rows: list) -> list:
    """Raise when any of the gate's rows failed, else return them."""
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}={r['failures']}" for r in failed)
        raise Q.QualityGateError(f"quality gate failed: {names}")
    return rows


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's checks on the newest date's calendar, top titles and platform bridge."""
    latest = S.latest_snapshot(tables.game_snapshots(spark, tables_dir)).checkpoint(eager=True)
    return gate_results(gate_relations(latest))


def declared_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 101 declared checks as failure counts, over raw, base, intermediate and mart relations.

    The raw ledger checks read the current state of each run (one row per
    run), since the stored ledger is an append-only log of transitions.
    """
    raw = tables.game_snapshots(spark, tables_dir)
    ledger = tables.load_runs(spark, tables_dir)
    runs = W.ingestion_runs(ledger)
    # Every base, intermediate and mart relation derives from the newest date;
    # its rows are written once instead of being selected from the history per check.
    latest = S.latest_snapshot(raw).checkpoint(eager=True)
    platforms = M.game_platforms(latest)
    genres = M.game_genres(latest)
    relations = gate_relations(latest)
    relations.update(
        {
            "raw_game_snapshots": raw,
            "raw_load_runs": runs,
            "ingestion_runs": runs,
            "game_platforms": platforms,
            "game_genres": genres,
            "game_stores": M.game_stores(latest),
            "platform_summary": M.platform_summary(platforms),
            "genre_summary": M.genre_summary(genres),
        }
    )
    return Q.run_checks(DECLARED_CHECKS, relations)
