"""Hand-worked cases for the scalar rules, windows, streaks, league means,
splits and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tipoff.functions import scalars as S
from tipoff.operators import accuracy as A
from tipoff.operators import splits
from tipoff.operators.clean import keep_one
from tipoff.operators.league import league_daily_avg
from tipoff.operators.rolling import series_features

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def series(spark, values, team=1):
    rows = [(day(i), 100 + i, team, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "GAME_DATE_EST date, GAME_ID long, TEAM1 long, X double")


def test_rolling_mean_needs_n_complete_previous_values(spark):
    df = series(spark, [100, 110, 90, 97, None, 120, 105, 99])
    out = series_features(df, ["TEAM1"], {"M3": (F.col("X"), 3)}, pos="P").orderBy("P")
    assert [r.M3 for r in out.collect()] == [None, None, None, 100, 99, None, None, None]


def test_streak_of_previous_run(spark):
    df = series(spark, [1, 1, 0, 0, 0, 1, 1, 0])
    out = series_features(df, ["TEAM1"], streaks={"ST": "X"}, pos="P").orderBy("P")
    assert [r.ST for r in out.collect()] == [0, 1, 2, -1, -2, -3, 1, 2]


def test_streak_resets_after_null(spark):
    df = series(spark, [1, None, 1, 1])
    out = series_features(df, ["TEAM1"], streaks={"ST": "X"}, pos="P").orderBy("P")
    assert [r.ST for r in out.collect()] == [0, 1, 0, 1]


@pytest.mark.parametrize("block", [3, 4, 4096])
def test_series_across_small_blocks(spark, block, monkeypatch):
    from tipoff.operators import sequence

    monkeypatch.setattr(sequence, "BLOCK", block)
    values = [1, 1, 0, 0, 0, 1, 1, 0, 1, 1, 1, 1, 0]
    df = series(spark, values)
    means = {"M2": (F.col("X"), 1)}
    out = series_features(df, ["TEAM1"], means, {"ST": "X"}, pos="P").orderBy("P").collect()
    assert [r.ST for r in out] == [0, 1, 2, -1, -2, -3, 1, 2, -1, 1, 2, 3, 4]
    assert [r.M2 for r in out] == [None] + [float(v) for v in values[:-1]]


def test_many_games_of_one_team_on_one_day(spark, monkeypatch):
    """A day with more games than a block holds is numbered in several buckets."""
    from tipoff.operators import sequence

    monkeypatch.setattr(sequence, "BLOCK", 64)
    n = 3000
    wins = [(i * i // 7) % 2 for i in range(n)]
    rows = [(day(0 if i < 10 else 1 if i < n - 10 else 2), 500 + 3 * i, 1, float(w)) for i, w in enumerate(wins)]
    df = spark.createDataFrame(rows[::-1], "GAME_DATE_EST date, GAME_ID long, TEAM1 long, X double")
    out = series_features(df, ["TEAM1"], {"M3": (F.col("X"), 3)}, {"ST": "X"}, pos="P").orderBy("GAME_ID").collect()
    assert [r.P for r in out] == list(range(n))
    assert [r.M3 for r in out] == [None] * 3 + [pytest.approx(sum(wins[i - 3 : i]) / 3) for i in range(3, n)]
    streak, expected = 0, []
    for w in wins:
        expected.append(streak)
        streak = (streak + 1 if streak > 0 else 1) if w else (streak - 1 if streak < 0 else -1)
    assert [r.ST for r in out] == expected
    # The last game of each day holds the day's value.
    means = league_daily_avg(df, ["X"], team_keys=["TEAM1"]).orderBy("GAME_DATE_EST").collect()
    assert [r.X_LEAGUE_AVG for r in means] == [wins[9], wins[n - 11], wins[n - 1]]


def test_rows_without_an_id_are_numbered_first(spark):
    from tipoff.operators.sequence import number_rows

    df = spark.createDataFrame([(1, day(0), 5), (1, day(0), None), (1, day(0), 9000), (1, day(1), 2)], "K int, D date, I long")
    out = number_rows(df, ["K"], ["D", "I"], "D", ids="I").orderBy("POS").collect()
    assert [(r.I, r.POS) for r in out] == [(None, 0), (5, 1), (9000, 2), (2, 3)]


def test_numbering_gives_the_day_of_the_next_row(spark):
    from tipoff.operators.sequence import number_rows

    df = spark.createDataFrame([(1, day(0), 5), (1, day(0), 9000), (1, day(3), 2), (2, day(1), 1)], "K int, D date, I long")
    out = number_rows(df, ["K"], ["D", "I"], "D", ids="I", until="UNTIL").orderBy("K", "POS").collect()
    assert [r.UNTIL for r in out] == [day(0), day(3), None, None]


def test_league_means_of_game_days_only(spark):
    rows = [(day(1), 1, "A", 100.0), (day(4), 2, "A", 110.0), (day(2), 3, "B", 90.0), (day(2), 4, "B", 80.0)]
    df = spark.createDataFrame(rows, "GAME_DATE_EST date, GAME_ID long, TEAM1 string, V double")
    out = league_daily_avg(df, ["V"], every_day=False).orderBy("GAME_DATE_EST").collect()
    assert [(r.GAME_DATE_EST, r.V_LEAGUE_AVG) for r in out] == [(day(1), 100.0), (day(2), 90.0), (day(4), 110.0)]


def test_feature_series_store_only_their_own_columns(spark):
    from tipoff.plans import features

    row = (day(1), 1, 7, 1, 8, 1, 2020, *[1.0] * 6)
    stats = ", ".join(f"{s} double" for s in ("PTS", "FG_PCT", "FT_PCT", "FG3_PCT", "AST", "REB"))
    schema = "GAME_DATE_EST date, GAME_ID long, TEAM1 int, TEAM1_home int, TEAM2 int, TEAM1_win int, SEASON int, "
    rows = spark.createDataFrame([row], schema + stats)
    shared = {"GAME_ID", "GAME_DATE_EST", "TEAM1_home", "UNTIL"}
    assert all(c.startswith("R_") for c in set(features.role_features(rows).columns) - shared)
    assert all(c.startswith("A_") for c in set(features.all_games_features(rows).columns) - shared)
    assert all(c.startswith("M_") for c in set(features.matchup_features(rows).columns) - shared)


def test_league_daily_mean_carries_values_forward(spark):
    # day:value; A 1:100, 4:110; B 2:90, 3:96; C 1:null, 3:104, 5:120
    rows = [
        ("A", 1, 100.0), ("A", 4, 110.0),
        ("B", 2, 90.0), ("B", 3, 96.0),
        ("C", 1, None), ("C", 3, 104.0), ("C", 5, 120.0),
    ]
    df = spark.createDataFrame(
        [(day(d), 1000 + i, t, v) for i, (t, d, v) in enumerate(rows)],
        "GAME_DATE_EST date, GAME_ID long, TEAM1 string, V double",
    )
    out = league_daily_avg(df, ["V"], team_keys=["TEAM1"]).orderBy("GAME_DATE_EST").collect()
    assert [r.GAME_DATE_EST for r in out] == [day(i) for i in range(1, 6)]
    assert [r.V_LEAGUE_AVG for r in out] == pytest.approx([100, 95, 100, 107, 120])


def test_preseason_and_playoff_ids(spark):
    ids = [1220000000000001, 2000000000000000, 2220000000000001, 3000000000000000]
    df = spark.createDataFrame([(i,) for i in ids], "GAME_ID long")
    out = df.where(~S.is_preseason()).select("GAME_ID", S.playoff_flag().alias("P")).orderBy("GAME_ID").collect()
    assert [(r.GAME_ID, r.P) for r in out] == [(2000000000000000, 0), (2220000000000001, 0), (3000000000000000, 1)]


def test_parse_record(spark):
    df = spark.createDataFrame([("4-3",), ("4-29",), ("0-0",), ("x",)], "R string")
    w, lo, rate = S.parse_record("R")
    out = df.select(w.alias("W"), lo.alias("L"), rate.alias("P")).collect()
    assert [(r.W, r.L) for r in out] == [(4, 3), (4, 29), (0, 0), (None, None)]
    assert out[0].P == pytest.approx(0.571429, abs=1e-6)
    assert out[1].P == pytest.approx(0.121212, abs=1e-6)
    assert out[2].P is None and out[3].P is None


def test_parse_minutes(spark):
    df = spark.createDataFrame([("34:30",), ("12",), ("-5",), ("-5:30",), (None,), ("abc",)], "M string")
    out = [r.V for r in df.select(S.parse_minutes("M").alias("V")).collect()]
    assert out == [34.5, 12.0, 5.0, 4.5, None, None]


def test_start_position(spark):
    df = spark.createDataFrame([(None, "F"), ("12", None), ("30", "G")], "MIN string, POS string")
    assert [r.C for r in df.select(S.start_position("MIN", "POS").alias("C")).collect()] == ["NP", "NS", "G"]


def test_season_from_game_code_and_calendar(spark):
    df = spark.createDataFrame([("0022200192000000xx",)], "C string")
    assert df.select(S.season_from_game_code("C").alias("S")).first().S == 2022
    days = spark.createDataFrame([(dt.date(2023, 9, 30),), (dt.date(2023, 10, 1),), (dt.date(2024, 4, 15),)], "D date")
    out = days.select(S.season_of_date("D").alias("S"), S.season_phases("D").alias("P")).collect()
    assert [(r.S, r.P) for r in out] == [
        (2022, []),
        (2023, ["regular"]),
        (2023, ["regular", "play_in", "playoffs"]),
    ]


def test_classify_threshold(spark):
    df = spark.createDataFrame([(0.5,)], "P double")
    row = df.select(S.classify("P").alias("A"), S.classify("P", strict=True).alias("B")).first()
    assert (row.A, row.B) == (1, 0)


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("-",), (None,), ("-5",), ("46.9",)], "T string")
    assert [r.V for r in df.select(S.coerce_numeric("T").alias("V")).collect()] == [0.0, 0.0, -5.0, 46.9]


def test_keep_best_row_by_quality(spark):
    from tipoff.operators.ingest import upsert_results

    # One id: (Final, 101 points) then (no status, 103 points): the first wins on quality.
    base = dict(GAME_DATE_EST=day(1), GAME_ID=7, HOME_TEAM_ID=1, VISITOR_TEAM_ID=2, SEASON=2019, FG_PCT_home=None,
                FT_PCT_home=None, FG3_PCT_home=None, AST_home=1, REB_home=1, PTS_away=90, FG_PCT_away=None,
                FT_PCT_away=None, FG3_PCT_away=None, AST_away=1, REB_away=1, HOME_TEAM_WINS=1,
                TEAM_ID_home=1, TEAM_ID_away=2)
    from tipoff.sources.tables import GAMES

    def row(status, pts, loaded):
        r = dict(base, GAME_STATUS_TEXT=status, PTS_home=pts, LOADED_AT=loaded)
        return tuple(r[f.name] for f in GAMES.fields)

    t0 = dt.datetime(2020, 1, 1, 10)
    hist = spark.createDataFrame([row("Final", 101, t0), row(None, 103, t0 + dt.timedelta(hours=1))], GAMES)
    empty = hist.limit(0).drop("LOADED_AT", "TEAM_ID_home", "TEAM_ID_away")
    out = upsert_results(hist, empty).collect()
    assert [r.PTS_home for r in out] == [101]
    hist2 = spark.createDataFrame([row(None, 101, t0), row(None, 103, t0 + dt.timedelta(hours=1))], GAMES)
    assert [r.PTS_home for r in upsert_results(hist2, empty).collect()] == [103]


def test_keep_one_is_order_free(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "z")], "K int, O int, V string")
    out = keep_one(df.repartition(3), ["K"], ["O"]).orderBy("K").collect()
    assert [(r.K, r.V) for r in out] == [(1, "a"), (2, "z")]


def _scored(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.5, 1), (0.5, 0), (0.3, 0), (0.2, 0)]
    return spark.createDataFrame(rows, "S double, Y int")


def test_running_team_accuracy(spark):
    rows = [(i, day(i), 1, 2, c) for i, c in enumerate([True, False, True, True])]
    df = spark.createDataFrame(rows, "GAME_ID long, GAME_DATE_EST date, HOME_TEAM_ID long, VISITOR_TEAM_ID long, CORRECT boolean")
    out = A.team_running_accuracy(df).where("TEAM_ID = 1").orderBy("GAME_NO").collect()
    assert [r.RUNNING_ACCURACY for r in out] == pytest.approx([1, 0.5, 2 / 3, 0.75])


def test_determine_seasons(spark):
    df = spark.createDataFrame([(2022, 100), (2023, 0)], "SEASON int, PTS_home int")
    row = A.determine_seasons(df).first()
    assert (row.UPCOMING_SEASON, row.COMPLETED_SEASON) == (2023, 2022)


def test_season_summary_of_empty_season(spark):
    scored = spark.createDataFrame(
        [(2023, 0, 0, 0.6)], "SEASON int, PTS_home int, HOME_TEAM_WINS int, HOME_WIN_PROB double"
    )
    out = A.season_summary(scored, scored.select("SEASON")).first()
    assert (out.TOTAL_GAMES, out.CORRECT_PREDICTIONS, out.ACCURACY, out.HOME_TEAM_WINS, out.HOME_TEAM_WIN_PCT) == (0, 0, 0.0, 0, 0.0)


@pytest.mark.parametrize("span,width", [(59, 1), (60, 3), (89, 3), (90, 7)])
def test_period_width(spark, span, width):
    rows = [(1, day(0), True), (2, day(span - 1), True)]
    df = spark.createDataFrame(rows, "GAME_ID long, GAME_DATE_EST date, CORRECT boolean")
    out = A.period_accuracy(df).orderBy("PERIOD_END").collect()
    last = out[-1]
    assert (last.PERIOD_END - last.PERIOD_START).days + 1 == min(width, span)


def test_periods_counted_back_from_last_day(spark):
    rows = [(i, day(i), True) for i in range(90)]
    df = spark.createDataFrame(rows, "GAME_ID long, GAME_DATE_EST date, CORRECT boolean")
    out = A.period_accuracy(df).orderBy("PERIOD_END").collect()
    assert len(out) == 13
    assert (out[0].PERIOD_START, out[0].PERIOD_END) == (day(0), day(5))
    assert (out[-1].PERIOD_START, out[-1].PERIOD_END) == (day(83), day(89))


def test_median_date_cut(spark):
    rows = [(i, day(d)) for i, d in enumerate([1, 2, 2, 2, 3, 4])]
    df = spark.createDataFrame(rows, "GAME_ID long, GAME_DATE_EST date")
    out = splits.split_at_median_date(df).collect()
    assert {r.CUT for r in out} == {day(2)}
    assert sum(r.HALF == "early" for r in out) == 1


def test_time_series_folds_positions(spark):
    rows = [(i, day(i)) for i in range(14)]
    df = spark.createDataFrame(rows, "GAME_ID long, GAME_DATE_EST date")
    out = splits.time_series_folds(df, 3).where("ROLE = 'test'").collect()
    tests = {f: sorted(r.GAME_ID for r in out if r.FOLD == f) for f in range(3)}
    assert tests == {0: [5, 6, 7], 1: [8, 9, 10], 2: [11, 12, 13]}


def test_stratified_folds_balanced(spark):
    rows = [(i, i % 3 == 0) for i in range(203)]
    df = spark.createDataFrame(rows, "GAME_ID long, Y boolean")
    out = splits.stratified_folds(df, "Y", 5, seed=3)
    sizes = out.groupBy("Y", "FOLD").count().collect()
    for label in (True, False):
        counts = [r["count"] for r in sizes if r.Y == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = splits.stratified_folds(df, "Y", 5, seed=3)
    assert sorted(out.collect()) == sorted(again.collect())


def test_normalize_types_and_playoff_removal(spark):
    from tipoff.operators.clean import normalize_types, remove_playoff

    df = spark.createDataFrame(
        [("2020-01-02", "104.0", "-3", "2019", 1), ("01/05/2020", "7", None, "2019", 0)],
        "GAME_DATE_EST string, GAME_ID string, PTS_home string, SEASON string, PLAYOFF int",
    )
    out = normalize_types(df).collect()
    assert [(r.GAME_DATE_EST, r.GAME_ID, r.PTS_home, r.SEASON) for r in out] == [
        (dt.date(2020, 1, 2), 104, 3, 2019),
        (dt.date(2020, 1, 5), 7, 0, 2019),
    ]
    assert remove_playoff(df, drop_rows=True).count() == 1
    assert "PLAYOFF" not in remove_playoff(df).columns


def test_feature_table_round_trip(spark, tmp_path):
    from tipoff.sources.feature_store import read_feature_table, restore_column_names, write_feature_table

    df = spark.createDataFrame(
        [(dt.date(2020, 1, 2), 1, 2019, 0.5), (dt.date(2021, 1, 2), 2, 2020, 0.7)],
        "GAME_DATE_EST date, GAME_ID long, SEASON int, PTS_AVG_LAST_3_ALL_x double",
    )
    write_feature_table(df, str(tmp_path), "feats", 1)
    back = read_feature_table(spark, str(tmp_path), "feats", 1, season=2020)
    assert [r.GAME_ID for r in back.collect()] == [2]
    lowered = back.toDF(*[c.lower() for c in back.columns])
    restored = restore_column_names(lowered, {c.lower(): c for c in df.columns})
    assert sorted(restored.columns) == sorted(df.columns)


def test_scored_season_of_empty_input_keeps_schema(spark):
    scored = spark.createDataFrame(
        [],
        "GAME_ID long, GAME_DATE_EST date, HOME_TEAM_ID long, VISITOR_TEAM_ID long, SEASON int, "
        "PTS_home int, HOME_TEAM_WINS int, HOME_WIN_PROB double",
    )
    out = A.scored_season(scored, 2023)
    assert out.count() == 0
    assert out.columns == A.SCORED_COLUMNS + ["SEASON"]
