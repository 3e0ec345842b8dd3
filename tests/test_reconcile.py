"""Hand-worked cases for comparing sources and for players' absences."""

import pytest

from tipoff.operators.reconcile import player_absences, reconcile_points

GAMES = "GAME_ID long, HOME_TEAM_ID long, VISITOR_TEAM_ID long, PTS_home int, PTS_away int, SEASON int, HOME_TEAM_WINS int"
LINES = "GAME_ID long, TEAM_ID long, PLAYER_ID long, MIN string, COMMENT string, PTS double"


def test_points_of_three_sources(spark):
    history = spark.createDataFrame([(1, 10, 20, 100, 90, 2020, 1), (2, 10, None, 80, 70, 2020, 1), (3, 30, 30, 5, 7, 2020, 0)], GAMES)
    feed = spark.createDataFrame([(1, 10, 20, 100, 91, 2020, 1), (4, 10, 20, None, 60, 2020, 0)], GAMES)
    lines = spark.createDataFrame(
        [(1, 10, 1, None, None, 60.0), (1, 10, 1, None, None, 60.0), (1, 10, 1, None, None, None), (1, 10, 2, None, None, 40.0), (5, 10, 1, None, None, None)], LINES
    )
    for rows in (lines, lines.union(lines)):
        got = {(r.GAME_ID, r.TEAM_ID): tuple(r)[2:] for r in reconcile_points(history, feed, rows).collect()}
        assert got == {
            (1, 10): (100, 100, 100.0, 3, True),
            (1, 20): (90, 91, None, 2, False),
            (2, 10): (80, None, None, 1, None),
            (3, 30): (7, None, None, 1, None),
            (4, 10): (None, None, None, 0, None),
            (4, 20): (None, 60, None, 1, None),
            (5, 10): (None, None, None, 0, None),
        }


def test_team_with_and_without_a_player(spark):
    games = spark.createDataFrame(
        [(1, 10, 20, 100, 90, 2020, 1), (2, 20, 10, 80, 85, 2020, 0), (3, 10, 20, 70, 90, 2020, 0), (4, 10, 20, None, 90, 2020, 0), (5, 10, 20, 90, 80, 2020, 1)], GAMES
    )
    # Player 7 plays games 1 and 2, misses 3 and 4 and isn't listed in 5; player 8 is listed for a team that isn't playing.
    lines = spark.createDataFrame(
        [(1, 10, 7, "30:00", None, 9.0), (2, 10, 7, "12", "", 9.0), (3, 10, 7, None, "DND - Injury/Illness", None),
         (3, 10, 7, None, None, None), (4, 10, 7, None, "DNP - Coach's decision", None), (1, 99, 8, "5", None, 1.0)], LINES
    )
    (row,) = player_absences(games, lines).collect()
    assert tuple(row)[:6] == (2020, 10, 7, 2, 2, 1)
    assert tuple(row)[6:] == pytest.approx((1.0, 0.0, 7.5, -20.0))
    assert player_absences(games, lines.limit(0)).count() == 0
