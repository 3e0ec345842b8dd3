"""Properties of the feature table, the plans and the models."""

import os

import pytest
from pyspark.sql import functions as F

from tipoff.operators import rolling
from tipoff.operators.stack import stack_sides
from tipoff.plans import features as feat
from tipoff.plans import games


def test_feature_table_layout():
    names = feat.feature_columns()
    assert len(names) == 245 and len(set(names)) == 245
    inputs = feat.model_input_columns()
    assert len(inputs) == 229
    assert not set(inputs) & (set(feat.POST_GAME) | {"TARGET", "GAME_DATE_EST", "GAME_ID"})
    assert names[20] == "HOME_TEAM_WIN_STREAK" and names[-1] == "REB_AVG_LAST_15_ALL_x_minus_y"


def test_feature_table_keeps_every_game(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = games.build_features_job(spark, folder)
    clean = games.cleaned_games(spark, folder)
    assert table.count() == clean.count() == table.select("GAME_ID").distinct().count()
    assert table.columns == feat.feature_columns()


def test_changing_a_result_never_changes_earlier_features(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = games.cleaned_games(spark, folder).cache()
    pivot = clean.orderBy("GAME_DATE_EST", "GAME_ID").select("GAME_DATE_EST", "GAME_ID").limit(101).collect()[100]
    flipped = clean.withColumn(
        "HOME_TEAM_WINS",
        F.when(F.col("GAME_ID") == pivot.GAME_ID, F.lit(1) - F.col("HOME_TEAM_WINS")).otherwise(F.col("HOME_TEAM_WINS")),
    ).withColumn(
        "PTS_home", F.when(F.col("GAME_ID") == pivot.GAME_ID, F.col("PTS_home") + 40).otherwise(F.col("PTS_home"))
    )
    teams_a = rolling.all_means(stack_sides(clean))
    teams_b = rolling.all_means(stack_sides(flipped))
    cols = [c for c in teams_a.columns if c[-2:] in ("_3", "_7") or c.endswith("_10") or c.endswith("_15")]
    before = (F.col("GAME_DATE_EST") < F.lit(pivot.GAME_DATE_EST)) | (
        (F.col("GAME_DATE_EST") == F.lit(pivot.GAME_DATE_EST)) & (F.col("GAME_ID") <= pivot.GAME_ID)
    )
    a = teams_a.where(before).select("GAME_ID", "TEAM1_home", *cols)
    b = teams_b.where(before).select("GAME_ID", "TEAM1_home", *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    changed = teams_a.select("GAME_ID", "TEAM1_home", *cols).exceptAll(teams_b.select("GAME_ID", "TEAM1_home", *cols))
    assert changed.count() > 0


def test_row_order_and_partitioning_do_not_matter(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = games.cleaned_games(spark, folder)
    a = rolling.streaks(stack_sides(clean))
    b = rolling.streaks(stack_sides(clean.repartition(7, "SEASON").sortWithinPartitions(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plans_use_no_row_at_a_time_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = games.build_features_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_refresh_replay_gives_same_rows(spark, data_root):
    from tipoff.plans import refresh

    folder = os.path.join(data_root, "sf0.001")
    first = refresh.daily_refresh_job(spark, folder)
    rows = sorted(map(tuple, first.select("GAME_ID", "HOME_TEAM_WIN_STREAK", "PTS_AVG_LAST_3_ALL_x").collect()))
    again = refresh.daily_refresh_job(spark, folder)
    assert sorted(map(tuple, again.select("GAME_ID", "HOME_TEAM_WIN_STREAK", "PTS_AVG_LAST_3_ALL_x").collect())) == rows
    assert again.select("GAME_ID").distinct().count() == again.count()
