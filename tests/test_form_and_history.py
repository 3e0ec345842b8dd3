"""Hand-worked cases for as-of joins, player form, lineups, the carried
history, published versions and predictions."""

import datetime as dt

import pytest

from tipoff.operators import form
from tipoff.operators.asof import latest_before
from tipoff.operators.history import next_snapshot
from tipoff.operators.ingest import HISTORY_COLUMNS
from tipoff.plans.refresh import backfill_feature_table
from tipoff.sources.feature_store import read_feature_table
from tipoff.sources.tables import BOXSCORE_FEED
from tipoff.streaming import results

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


@pytest.mark.parametrize("block", [2, 4096])
def test_latest_row_strictly_before(spark, block):
    right = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 1, "n")], "K string, T int, V string")
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate([("a", 1), ("a", 2), ("a", 3), ("a", 3), ("a", 9), ("b", 2), ("c", 5), (None, 5)])], "I int, K string, T int")
    got = {r.I: r.V for r in latest_before(left, right, ["K"], ["T"], block).collect()}
    assert got == {0: None, 1: "x", 2: "x", 3: "x", 4: "y", 5: None, 6: None, 7: None}


def games(spark, rows):
    return spark.createDataFrame([(g, day(d), h, v, 2019) for g, d, h, v in rows], "GAME_ID long, GAME_DATE_EST date, HOME_TEAM_ID long, VISITOR_TEAM_ID long, SEASON int")


def players(spark, rows):
    rows = [(g, p, t, None if m is None else float(m), None if s is None else float(s), day(d)) for g, d, p, t, m, s in rows]
    return spark.createDataFrame(rows, "GAME_ID long, PLAYER_ID long, TEAM_ID long, MINUTES double, POINTS double, GAME_DATE_EST date")


def test_missed_games_do_not_fill_the_window(spark):
    lines = players(spark, [(1, 1, 7, 1, 10, 4), (2, 2, 7, 1, None, None), (3, 3, 7, 2, 20, None), (4, 4, 7, 2, 30, 6), (5, 5, 7, 2, None, None)])
    got = {(r.GAME_ID, r.MEASURE): r.VALUE for r in form.player_form(lines, [2]).collect()}
    assert [got[g, "MIN"] for g in range(1, 6)] == [None, None, None, 15.0, 25.0]
    assert [got[g, "PTS"] for g in range(1, 6)] == [None, None, None, None, None]


def test_form_is_read_in_one_pass_over_the_games_of_a_player(spark):
    lines = players(spark, [(1, 1, 7, 1, 10, 4), (2, 2, 7, 1, None, 9), (3, 3, 7, 2, 20, 6), (4, 4, 7, 2, 30, 6), (4, 4, None, 2, 30, 6)])
    form_table = form.player_form(lines, [2])
    assert "LeftOuter" not in form_table._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.GAME_ID, r.PLAYER_ID): r.VALUE for r in form_table.where("MEASURE = 'PTS'").collect()}
    assert got == {(1, 7): None, (2, 7): None, (3, 7): None, (4, 7): 5.0, (4, None): None}


def test_lineup_comes_from_the_latest_game_with_lines(spark):
    played = games(spark, [(1, 1, 1, 2), (2, 2, 1, 2), (3, 3, 2, 1), (4, 3, 1, 3)])
    lines = players(spark, [(1, 1, 7, 1, 10, 4), (1, 1, 8, 1, 20, None), (1, 1, 9, 2, 30, 5), (3, 3, 7, 1, 99, 99)])
    got = {(r.GAME_ID, r.TEAM1): (r.PLAYERS, r.LINEUP_MIN, r.LINEUP_PTS) for r in form.lineup_strength(played, lines).collect()}
    # Game 2 has no lines, so game 3 still looks back to game 1; game 4 follows game 3 on the same day.
    assert got[1, 1] == (0, None, None) and got[2, 1] == (2, 30.0, 4.0) and got[3, 1] == (2, 30.0, 4.0)
    assert got[4, 1] == (1, 54.5, 51.5) and got[4, 3] == (0, None, None) and got[3, 2] == (1, 30.0, 5.0)


def feed_rows(spark, rows):
    """Made-up scraped rows: fetch day, game, home and visitor points."""
    out = []
    for fetched, game, home, away in rows:
        for team, match, points, won in ((1, "AAA vs. BBB", home, home > away), (2, "BBB @ AAA", away, away > home)):
            values = {f.name: "1" for f in BOXSCORE_FEED.fields} | {
                "TEAM_ID": str(team), "GAME_ID": f"{game:018d}", "MATCHUP": match, "PTS": str(points),
                "WL": "W" if won else "L", "GAME_DATE": "01/02/2020", "FETCHED_AT": dt.datetime(2020, 1, fetched, 9),
            }
            out.append(tuple(values[f.name] for f in BOXSCORE_FEED.fields))
    return spark.createDataFrame(out, BOXSCORE_FEED)


def test_history_carries_results_and_their_days(spark):
    feed = feed_rows(spark, [(3, 5, 90, 80), (4, 5, 90, 80), (5, 5, 91, 80), (5, 6, 70, 75)])
    start = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(HISTORY_COLUMNS, column_types())) + ", IS_FINAL boolean, ADDED_ON date, CHANGED_ON date")
    days, latest = {}, start
    for d in (3, 4, 5):
        latest = next_snapshot(latest, feed, dt.date(2020, 1, d))
        days[d] = {r.GAME_ID: (r.PTS_home, r.ADDED_ON.day, r.CHANGED_ON and r.CHANGED_ON.day) for r in latest.collect()}
    assert days == {3: {5: (90, 3, None)}, 4: {5: (90, 3, None)}, 5: {5: (91, 3, 5), 6: (70, 5, None)}}
    again = next_snapshot(latest, feed.union(feed), dt.date(2020, 1, 5))
    assert sorted(again.collect()) == sorted(latest.collect())


def test_feed_files_that_arrive_together_are_one_batch(spark, tmp_path):
    feed = feed_rows(spark, [(3, 5, 90, 80), (4, 6, 70, 75), (5, 7, 91, 80)])
    feed.repartition(3, "GAME_ID", "TEAM_ID").write.parquet(str(tmp_path / "feed"))
    assert len(list((tmp_path / "feed").glob("*.parquet"))) > 1
    root = str(tmp_path / "results")
    assert results.run_results_stream(spark, str(tmp_path / "feed"), root).count() == 3
    assert results.committed_batches(spark, root) == [0]
    feed_rows(spark, [(6, 8, 99, 80)]).write.mode("append").parquet(str(tmp_path / "feed"))
    assert results.run_results_stream(spark, str(tmp_path / "feed"), root).count() == 4


def column_types():
    kinds = {"GAME_DATE_EST": "date", "GAME_STATUS_TEXT": "string", "GAME_ID": "long", "HOME_TEAM_ID": "long", "VISITOR_TEAM_ID": "long"}
    return [kinds.get(c, "double" if "PCT" in c else "int") for c in HISTORY_COLUMNS]


def test_backfilled_table_is_read_by_name_and_version(spark, tmp_path):
    rows = [(day(1), 1, 10, 2019, 0.5), (day(1), 2, 11, 2019, None), (day(2), 1, 12, 2019, 0.7)]
    features = spark.createDataFrame(rows, "GAME_DATE_EST date, HOME_TEAM_ID long, GAME_ID long, SEASON int, Avg_x double")
    for table, key in ((features, 2), (features.union(spark.createDataFrame([(day(1), 1, 13, 2019, 0.1)], features.schema)), 3)):
        written = backfill_feature_table(table, str(tmp_path), "stats", 4).collect()
        assert {len(r.KEY_COLUMNS) for r in written} == {key} and len(written) == table.count()
        back = read_feature_table(spark, str(tmp_path), "stats", 4)
        assert back.columns == table.columns and sorted(back.select("GAME_ID").collect()) == sorted(table.select("GAME_ID").collect())
