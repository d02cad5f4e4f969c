"""Top titles and headline counts on hand-built calendars: ties, nulls and the edges of each window."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators import digest, ranking

DAY = dt.date(2026, 11, 5)


@pytest.fixture(scope="module")
def calendar(spark):
    def row(game_id, days, rating=None, metacritic=None, added=None, name=None):
        released = None if days is None else DAY + dt.timedelta(days=days)
        bucket = "tba" if days is None else "upcoming" if days > 0 else "recent"
        return (DAY, game_id, name or f"Game {game_id}", released, bucket, days, "PC", "Action", rating, metacritic, added, None)

    rows = [
        row(1, 0, 4.5, 80),
        row(2, -90, 4.5, 90),
        row(3, -91, 5.0, 99),
        row(4, -1, None, 99),
        row(5, -5, 4.5, 80),
        row(6, 0, 4.5, 80, name="Another"),
        row(11, 1, 3.0, added=50),
        row(12, 90, 4.0, added=50),
        row(13, 91, 5.0, added=900),
        row(14, 2, 5.0, added=None),
        row(15, 3, None, added=7),
        row(16, None, 5.0, added=999),
    ]
    return spark.createDataFrame(
        rows,
        "snapshot_date date, game_id long, game_name string, released date, release_bucket string, days_from_snapshot long,"
        " primary_platform string, genre_names string, rating double, metacritic int, added int, source_url string",
    )


def _ids(frame):
    return [r["game_id"] for r in frame.sort("rank_in_group").collect()]


def test_recent_titles_rank_by_rating_then_score_then_date_then_name(calendar):
    # 2 leads by score; 6 and 1 tie on all but their names; unrated 4 is last; 3 is a day too old.
    assert _ids(ranking.top_recent(calendar)) == [2, 6, 1, 5, 4]
    assert _ids(ranking.top_recent(calendar, k=2)) == [2, 6]


def test_upcoming_titles_rank_by_adds_then_rating(calendar):
    assert _ids(ranking.top_upcoming(calendar)) == [12, 11, 15, 14]


def test_top_titles_hold_both_groups_and_their_heads(calendar):
    top = ranking.top_titles(calendar)
    assert top.columns == ranking.TOP_TITLE_COLUMNS and top.count() == 9
    head = ranking.top_titles_head(top, 1).collect()
    assert sorted(r["game_name"] for r in head) == ["Game 12", "Game 2"]


def test_headline_names_the_first_of_each_group(calendar):
    row = digest.headline_metrics(calendar).first()
    assert (row["best_recent_title"], row["top_upcoming_title"]) == ("Game 2", "Game 12")
    none = digest.headline_metrics(calendar.limit(0)).first()
    assert none["best_recent_title"] == none["top_upcoming_title"] == digest.NOT_AVAILABLE
