"""Laws of the model jobs on the smallest scale."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.operators import splits
from tipoff.plans import features, modeling


@pytest.fixture(scope="module")
def sets(spark, data_root):
    return modeling.encoded_sets(modeling.feature_table(spark, os.path.join(data_root, "sf0.001")))


def test_probabilities_and_attributions(spark, sets):
    train, test, _ = sets
    model = modeling.fit(train, {"maxIter": 8.0})
    probs = modeling.probability(model, test)
    lo, hi = probs.agg(F.min("PROB"), F.max("PROB")).first()
    assert 0.0 <= lo <= hi <= 1.0
    nodes = modeling._tree_nodes(spark, model).toPandas()
    attrs = modeling.shapley_frame(model, test, nodes)
    raw = model.transform(test).select("GAME_ID", vector_to_array("rawPrediction")[1].alias("RAW"))
    joined = attrs.join(raw, "GAME_ID").select(
        "MARGIN", "RAW", (F.aggregate("CONTRIBUTIONS", F.lit(0.0), lambda a, b: a + b) + F.col("BIAS")).alias("SUM")
    ).collect()
    assert joined
    for r in joined:
        assert r.SUM == pytest.approx(r.MARGIN, abs=1e-9)
        assert r.MARGIN == pytest.approx(r.RAW, abs=1e-6)


def test_a_stored_feature_table_computes_comparisons_when_read(spark):
    day, stat = F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")), (F.col("id") * 7 % 50).cast("double")
    games = spark.range(40).select(
        day.alias("GAME_DATE_EST"), (F.col("id") + 2 * 10**15).alias("GAME_ID"), (F.col("id") % 3).alias("HOME_TEAM_ID"),
        ((F.col("id") + 1) % 3).alias("VISITOR_TEAM_ID"), F.lit(2019).alias("SEASON"), *[stat.alias(c) for c in spec.GAME_STATS],
        (F.col("id") % 2).cast("int").alias("HOME_TEAM_WINS"),
    )
    stored = features.build_features(games, stored=True)
    assert "Window" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert stored.orderBy("GAME_ID").collect() == features.build_features(games).orderBy("GAME_ID").collect()


def test_a_fit_keeps_its_input(sets, monkeypatch):
    class Fit:
        def fit(self, games):
            return games.storageLevel.useMemory

    monkeypatch.setattr(modeling, "_gbt", lambda params, seed: Fit())
    assert modeling.fit_vectors(modeling.assembled(sets[0]), {})


def test_out_of_fold_rows_are_scored_once(spark, sets):
    train, _, _ = sets
    oof, models = modeling.cross_validate(train, k=3, params={"maxIter": 5.0})
    assert len(models) == 3
    counts = oof.groupBy("GAME_ID").count().agg(F.max("count"), F.count(F.lit(1))).first()
    assert counts[0] == 1
    assert counts[1] == train.where(F.col("TARGET").isNotNull()).count()
    folds = splits.stratified_folds(train, "TARGET", 3, modeling.SEED).select("GAME_ID", "FOLD")
    assert oof.select("GAME_ID", "FOLD").exceptAll(folds).isEmpty()


def test_folds_are_dealt_without_sorting_the_inputs(spark, sets):
    train, _, _ = sets
    folds = modeling.folded(train, "TARGET", 3, modeling.SEED)
    assert folds.select("GAME_ID", "FOLD").exceptAll(splits.stratified_folds(train, "TARGET", 3, modeling.SEED).select("GAME_ID", "FOLD")).isEmpty()
    assert "Window" not in folds._jdf.queryExecution().optimizedPlan().toString()


def test_fold_models_leave_no_stored_vectors_behind(spark, sets):
    train, _, _ = sets
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    oof, _ = modeling.cross_validate(train, 2, {"maxIter": 2.0})
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before and oof.count() > 0


def test_pending_games_are_scored_but_not_learned_from(spark, sets):
    _, test, _ = sets
    pending = test.where("PTS_home = 0")
    assert pending.where("OUTCOME is not null").isEmpty()
    assert test.where("PTS_home <> 0 and OUTCOME is null").isEmpty()


def check_trials(rows, trials):
    assert sorted(r.TRIAL for r in rows) == list(range(trials))
    best = [r for r in rows if r.BEST]
    assert len(best) == 1 and best[0].AUC == max(r.AUC for r in rows)
    drawn = modeling.draw_settings(trials)
    assert all(r.PARAMS == drawn[r.TRIAL] and len(r.PARAMS) == 11 for r in rows)
    assert len({tuple(sorted(r.PARAMS.items())) for r in rows}) == trials


def test_search_has_one_best_trial_and_repeatable_settings(spark, sets):
    train, _, _ = sets
    check_trials(modeling.tune(train, trials=12, k=2).collect(), 12)


def test_search_in_time_judges_later_games_only(spark, sets):
    train, _, _ = sets
    rows = modeling.tune_in_time(train, trials=6, k=3).collect()
    check_trials(rows, 6)
    tested = splits.time_series_folds(train, 3).where("ROLE = 'test'")
    assert {r.SCORED for r in rows} == {modeling.labelled(tested).count()}


def noisy_games(spark, n=400):
    """Made-up games whose result depends on the first of three inputs."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, 3))
    won = (x[:, 0] + rng.normal(size=n) > 0).astype(float)
    rows = [(i, Vectors.dense(v), float(y), 0, i % 4) for i, (v, y) in enumerate(zip(x, won))]
    return spark.createDataFrame(rows, ["GAME_ID", "features", "OUTCOME", "SEASON_CODE", "FOLD"]), x, won


def test_published_model_scores_as_it_was_selected(spark, sets, tmp_path):
    train, test, fitted = sets
    model = modeling.fit(train, {"maxIter": 5.0})
    oof = modeling.cross_validate(train, 2, {"maxIter": 5.0})[0]
    sigmoid, isotonic = modeling.sigmoid_fits(oof, 2), modeling.isotonic_fits(oof, 2)
    probs = modeling.probability(model, test)
    expected = {
        "base": probs.withColumn("CALIBRATED", F.col("PROB")),
        "sigmoid": modeling.sigmoid_calibrated(probs, sigmoid),
        "isotonic": modeling.isotonic_calibrated(probs, isotonic),
    }
    games = test.drop("HOME_CODE", "VISITOR_CODE", "SEASON_CODE")
    for selected, frame in expected.items():
        path = str(tmp_path / selected)
        modeling.publish_model(model, path, fitted, selected, sigmoid, isotonic)
        got = {r.GAME_ID: r.PROB for r in modeling.published_probability(spark, path, games).collect()}
        assert got == pytest.approx({r.GAME_ID: r.CALIBRATED for r in frame.collect()})
