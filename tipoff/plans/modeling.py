"""Home-win models with Spark ML: training, cross-validation, tuning,
calibration, scoring, importance and per-game attributions.

The feature table is materialised once per job; every fit and every metric
is a Spark job.  Spark's driver only loops over folds and trials (small, fixed
counts) and keeps model objects, never data rows.  Fits of different folds
or trials run concurrently from a thread pool so small fits share the
cluster instead of queueing.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import StorageLevel, cloudpickle

from tipoff.functions import scalars as S
from tipoff.functions import treeshap
from tipoff.operators import boosters, calibration, metrics, splits
from tipoff.operators.util import attach_one_row, union_all
from tipoff.plans.features import build_features, model_input_columns
from tipoff.plans.games import cleaned_games
from tipoff.session import cut_lineage, scratch_path

# Tree settings carried over from the tuned boosted-tree configuration:
# shallow trees, row subsampling 0.53 and feature fraction 0.43.
GBT_DEFAULTS = {
    "maxDepth": 2.0,
    "stepSize": 0.05,
    "maxIter": 60.0,
    "subsamplingRate": 0.53,
    "featureFraction": 0.43,
    "maxBins": 32.0,
    "minInstancesPerNode": 30.0,
    "minInfoGain": 0.0,
    "minWeightFractionPerNode": 0.0,
    # Weight of home wins relative to visitor wins, and by how much the weight
    # of a game grows per season, as an exponent.
    "homeWinWeight": 1.0,
    "seasonGrowth": 0.0,
}
# Missing model inputs become this value, below every real value, so trees
# can route them on their own.
MISSING = -1.0e6
CODE_COLUMNS = {"HOME_TEAM_ID": "HOME_CODE", "VISITOR_TEAM_ID": "VISITOR_CODE", "SEASON": "SEASON_CODE"}
# The result that models learn from: null for pending games, whose TARGET is a
# placeholder. They are scored, never learned from or evaluated.
LABEL = "OUTCOME"
SEED = 13


def input_columns() -> list[str]:
    """Model inputs: pre-game columns, with team and season as fitted codes."""
    return [CODE_COLUMNS.get(c, c) for c in model_input_columns()]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, materialised once for the fits that reuse it."""
    return build_features(cleaned_games(spark, data_dir), stored=True)


def encoded_sets(features: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, fitted encoding) of all games, with ``OUTCOME``: test drops
    the warm-up season; codes are offsets fitted on training rows only."""
    outcome = F.when(~S.is_pending("PTS_home"), F.col("TARGET").cast("double"))
    tagged = splits.split_by_season(features.withColumn(LABEL, outcome))
    fitted = tagged.where(F.col("SPLIT") == "TRAIN").agg(
        F.min("HOME_TEAM_ID").alias("MIN_TEAM"), F.min("SEASON").alias("MIN_SEASON")
    )
    coded = splits.apply_encoding(tagged, fitted)
    train = coded.where(F.col("SPLIT") == "TRAIN").drop("SPLIT", "OVERLAP")
    test = coded.where((F.col("SPLIT") == "TEST") & ~F.col("OVERLAP")).drop("SPLIT", "OVERLAP")
    return train, test, fitted


def _gbt(params: dict[str, float], seed: int) -> GBTClassifier:
    p = {**GBT_DEFAULTS, **params}
    return GBTClassifier(
        labelCol=LABEL,
        featuresCol="features",
        maxDepth=int(p["maxDepth"]),
        stepSize=float(p["stepSize"]),
        maxIter=int(p["maxIter"]),
        subsamplingRate=float(p["subsamplingRate"]),
        featureSubsetStrategy=str(round(float(p["featureFraction"]), 4)),
        maxBins=int(p["maxBins"]),
        minInstancesPerNode=int(p["minInstancesPerNode"]),
        minInfoGain=float(p["minInfoGain"]),
        minWeightFractionPerNode=float(p["minWeightFractionPerNode"]),
        weightCol=WEIGHT,
        seed=seed,
    )


def prepare_stages() -> list:
    """Fill missing inputs and assemble the feature vector."""
    cols = input_columns()
    fill = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING}) AS `_IN_{c}`" for c in cols)
    return [
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_IN_{c}" for c in cols], outputCol="features"),
    ]


WEIGHT = "GAME_WEIGHT"
# Partitions of a training input. Row subsampling is seeded per partition, so
# the number is fixed, not derived from the data or the machine: raise it for
# training sets of many millions of games.
FIT_PARTITIONS = 8


def labelled(rows: DataFrame) -> DataFrame:
    """The games with a known result."""
    return rows.where(F.col(LABEL).isNotNull())


def weighted(rows: DataFrame, params: dict[str, float] | None = None) -> DataFrame:
    """``rows`` with the weight that each game has in a fit."""
    p = {**GBT_DEFAULTS, **(params or {})}
    side = F.when(F.col(LABEL) == 1, F.lit(float(p["homeWinWeight"]))).otherwise(1.0)
    return rows.withColumn(WEIGHT, side * F.exp(F.lit(float(p["seasonGrowth"])) * F.col("SEASON_CODE")))


def dealt(rows: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """``rows`` in the same partitions and order whatever machine reads them."""
    return rows.repartition(partitions, "GAME_ID").sortWithinPartitions("GAME_ID")


def assembled(rows: DataFrame) -> DataFrame:
    """Feature vectors of ``rows``, not stored: for searches that need few of them."""
    kept = [c for c in ("GAME_ID", "FOLD", "SEASON_CODE", "features", LABEL) if c in [*rows.columns, "features"]]
    return PipelineModel(stages=prepare_stages()).transform(rows).select(*kept)


def vectors_of(rows: DataFrame) -> DataFrame:
    """Feature vectors, assembled and stored once for all fits on them."""
    return cut_lineage(assembled(rows))


def folded(rows: DataFrame, label: str, k: int, seed: int) -> DataFrame:
    """``rows`` with their stratified ``FOLD``. Folds are dealt from ids and
    labels alone, so the many inputs of a game are not sorted for it."""
    folds = splits.stratified_folds(rows.select("GAME_ID", label), label, k, seed)
    return rows.join(cut_lineage(folds.select("GAME_ID", "FOLD")), "GAME_ID")


def stop_early(vectors: DataFrame, params: dict[str, float] | None = None, k: int = 5, seed: int = SEED) -> dict[str, float]:
    """``params`` with the number of rounds after which boosting stops
    improving on held-out games: the median of ``k`` folds. Without games of
    both results to hold out the number stays as it is."""
    params = {**GBT_DEFAULTS, **(params or {})}
    folds = folded(labelled(vectors), LABEL, k, seed)
    grown = cut_lineage(boosters.rounds_until_stop(folds, LABEL, k, params, seed))
    middle = boosters.best_round(grown).agg(F.median("BEST_ROUND")).first()[0]
    return params if middle is None else {**params, "maxIter": float(round(middle))}


def probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``GAME_ID`` and ``PROB``, the predicted home-win probability."""
    out = model.transform(rows)
    return out.select("GAME_ID", vector_to_array("probability")[1].alias("PROB"), *[c for c in (LABEL,) if c in rows.columns])


def fit_vectors(vectors: DataFrame, params: dict[str, float] | None = None, seed: int = SEED) -> GBTClassificationModel:
    """The boosted trees of the games of ``vectors`` with a known result.
    Without ``params`` the defaults hold, and the number of rounds is found first."""
    params = stop_early(vectors, seed=seed) if params is None else params
    # Kept while fitting: a fit asks for its input more than once, and each time
    # all vectors would be shuffled again.
    games = dealt(weighted(labelled(vectors), params)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _gbt(params, seed).fit(games)
    finally:
        games.unpersist()


def fit(train: DataFrame, params: dict[str, float] | None = None, seed: int = SEED) -> PipelineModel:
    """As :func:`fit_vectors`, from feature rows: a pipeline that prepares them too."""
    return PipelineModel(stages=[*prepare_stages(), fit_vectors(vectors_of(train), params, seed)])


def save_model(model: PipelineModel, path: str, fitted: DataFrame, extra: dict | None = None) -> None:
    """Save the pipeline with its input schema and fitted encodings."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = fitted.select(
        F.lit(json.dumps(input_columns())).alias("input_columns"),
        "MIN_TEAM",
        "MIN_SEASON",
        F.lit(json.dumps(extra or {})).alias("details"),
    )
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    """The saved pipeline and its one-row encoding table."""
    return PipelineModel.load(f"{path}/pipeline"), spark.read.json(f"{path}/metadata").select("MIN_TEAM", "MIN_SEASON")


def cross_validate(
    train: DataFrame, k: int = 5, params: dict[str, float] | None = None, seed: int = SEED
) -> tuple[DataFrame, list[PipelineModel]]:
    """Stratified k-fold fits; every training row scored by the model that
    did not see it, pending games included.  Returns (``GAME_ID, FOLD, PROB,
    OUTCOME``, fold models)."""
    prepare = prepare_stages()
    # Dealt once for all folds: leaving a fold out keeps the partitions and
    # the order of the other games.
    vectors = dealt(assembled(folded(train.where("TARGET is not null"), "TARGET", k, seed))).persist(StorageLevel.MEMORY_AND_DISK)

    def one(i: int):
        seen = weighted(labelled(vectors.where(F.col("FOLD") != i)), params)
        booster = _gbt(params or {}, seed).fit(seen)
        held = booster.transform(vectors.where(F.col("FOLD") == i)).select(
            "GAME_ID", vector_to_array("probability")[1].alias("PROB"), LABEL, F.lit(i).alias("FOLD")
        )
        return PipelineModel(stages=[*prepare, booster]), held

    try:
        with ThreadPoolExecutor(max_workers=k) as pool:
            results = list(pool.map(one, range(k)))
        oof = union_all([h for _, h in results]).select("GAME_ID", F.col("FOLD").cast("int").alias("FOLD"), "PROB", LABEL)
        return cut_lineage(oof), [m for m, _ in results]
    finally:
        vectors.unpersist()


def ensemble_probability(models: list[PipelineModel], rows: DataFrame) -> DataFrame:
    """Mean probability of the fold models per game: inputs are prepared once
    and each model adds a column."""
    out = PipelineModel(stages=models[0].stages[:-1]).transform(rows).select("GAME_ID", "features")
    for i, model in enumerate(models):
        booster = model.stages[-1]
        names = {booster.rawPredictionCol: f"_R{i}", booster.probabilityCol: f"_P{i}", booster.predictionCol: f"_C{i}"}
        out = booster.transform(out, names)
    mean = sum(vector_to_array(f"_P{i}")[1] for i in range(len(models))) / len(models)
    return out.select("GAME_ID", mean.alias("PROB"))


# ----------------------------------------------------------------- jobs


def train_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training seasons, save the model with its input schema and
    encodings, and score every game of the test season."""
    train, test, fitted = encoded_sets(feature_table(spark, data_dir))
    model = fit(train)
    save_model(model, scratch_path(spark, "home_win_model"), fitted, {"params": GBT_DEFAULTS})
    scored = probability(model, test)
    return scored.select("GAME_ID", "PROB", S.classify("PROB").alias("PREDICTION"))


def out_of_fold_scores_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every training game scored by the fold model that did not see it."""
    train, _, _ = encoded_sets(feature_table(spark, data_dir))
    oof, _ = cross_validate(train, k)
    return oof.select("GAME_ID", "FOLD", "PROB")


def fold_ensemble_scores_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Test games scored by the mean of the fold models, cut at the best ROC
    threshold of the pooled out-of-fold scores."""
    train, test, _ = encoded_sets(feature_table(spark, data_dir))
    oof, models = cross_validate(train, k)
    best = metrics.best_threshold(metrics.roc_points(oof, "PROB", LABEL)).select(F.col("BEST_THRESHOLD").alias("THRESHOLD"))
    probs = attach_one_row(ensemble_probability(models, test), best)
    return probs.select("GAME_ID", "PROB", "THRESHOLD", (F.col("PROB") > F.col("THRESHOLD")).cast("int").alias("PREDICTION"))


def draw_settings(trials: int, seed: int = SEED) -> list[dict[str, float]]:
    """``trials`` random tree settings of 11 parameters, each drawn on its own."""
    rng = np.random.default_rng(seed)
    return [
        {
            "maxDepth": float(rng.integers(1, 4)),
            "stepSize": float(np.exp(rng.uniform(math.log(0.02), math.log(0.3)))),
            "maxIter": float(round(np.exp(rng.uniform(math.log(10), math.log(150))))),
            "subsamplingRate": float(rng.uniform(0.4, 0.9)),
            # The many rolling means resemble each other: trees need few of them at a time.
            "featureFraction": float(rng.uniform(0.05, 0.6)),
            "maxBins": float(rng.choice([16, 32, 64])),
            "minInstancesPerNode": float(rng.integers(1, 60)),
            "minInfoGain": float(rng.choice([0.0, 1e-4, 1e-3])),
            "minWeightFractionPerNode": float(rng.choice([0.0, 0.01, 0.05])),
            "homeWinWeight": float(rng.uniform(0.8, 1.25)),
            "seasonGrowth": float(rng.uniform(0.0, 0.2)),
        }
        for _ in range(trials)
    ]


def search(vectors: DataFrame, trials: int, k: int, seed: int, most: int, ordered: bool = False) -> DataFrame:
    """One row per trial with ``TRIAL, PARAMS, SCORED, AUC`` and ``BEST``: the
    highest AUC, the first trial on ties. Each trial is a task, see
    ``operators.boosters``."""
    settings = draw_settings(trials, seed)
    drawn = vectors.sparkSession.createDataFrame(list(enumerate(settings)), "TRIAL int, PARAMS map<string,double>")
    aucs = cut_lineage(boosters.trial_aucs(vectors, LABEL, settings, k, seed, most, ordered))
    best = aucs.agg(F.min_by("TRIAL", F.struct(F.coalesce(-F.col("AUC"), F.lit(1.0)), F.col("TRIAL"))).alias("_BEST"))
    return attach_one_row(drawn.join(aucs, "TRIAL"), best).select(
        "TRIAL", "PARAMS", "SCORED", "AUC", (F.col("TRIAL") == F.col("_BEST")).alias("BEST")
    )


def tune(train: DataFrame, trials: int = 150, k: int = 5, seed: int = SEED, most: int = boosters.LEARNED_ON) -> DataFrame:
    """Random search scored by the pooled AUC of stratified folds, see :func:`search`."""
    return search(assembled(folded(labelled(train), LABEL, k, seed)), trials, k, seed, most)


def tune_in_time(train: DataFrame, trials: int = 150, k: int = 5, seed: int = SEED, most: int = boosters.LEARNED_ON) -> DataFrame:
    """Random search scored on games later than those learned from: each of
    the last ``k`` blocks in time order by a model of all earlier games. The
    earliest games are in no block and never scored."""
    tested = splits.time_series_folds(train.select("GAME_DATE_EST", "GAME_ID"), k).where("ROLE = 'test'").select("GAME_ID", "FOLD")
    folds = train.join(tested, "GAME_ID", "left").fillna(-1, ["FOLD"])
    return search(assembled(folds), trials, k, seed, most, ordered=True)


def save_winner(table: DataFrame, name: str) -> None:
    table.where("BEST").select("PARAMS", "AUC").coalesce(1).write.json(scratch_path(table.sparkSession, name))


def tune_classifier_job(spark: SparkSession, data_dir: str, trials: int = 150, seed: int = SEED) -> DataFrame:
    """Random search over tree settings; the winning parameters are saved."""
    train, _, _ = encoded_sets(feature_table(spark, data_dir))
    table = tune(train, trials, seed=seed)
    save_winner(table, "tuned_params")
    return table.drop("SCORED")


def tune_time_ordered_job(spark: SparkSession, data_dir: str, trials: int = 150, seed: int = SEED) -> DataFrame:
    """Random search judged on later games only; the winning parameters are saved."""
    train, _, _ = encoded_sets(feature_table(spark, data_dir))
    table = tune_in_time(train, trials, seed=seed)
    save_winner(table, "tuned_params_in_time")
    return table


def early_stopping_job(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = boosters.ROUNDS, patience: int = boosters.PATIENCE) -> DataFrame:
    """The held-out AUC of each fold after every round of boosting, up to
    ``patience`` rounds past its best; each fold's model as it stood at its
    best round is saved."""
    train, _, _ = encoded_sets(feature_table(spark, data_dir))
    vectors = assembled(folded(train.where("TARGET is not null"), "TARGET", k, SEED))
    grown = cut_lineage(boosters.rounds_until_stop(vectors, LABEL, k, GBT_DEFAULTS, SEED, rounds=rounds, patience=patience))
    marked = grown.join(F.broadcast(boosters.best_round(grown)), "FOLD")
    kept = marked.where(F.col("ROUND") <= F.col("BEST_ROUND")).drop("BEST_ROUND", "VALID_AUC")
    kept.write.partitionBy("FOLD").parquet(scratch_path(spark, "fold_models"))
    return marked.select("FOLD", "ROUND", "VALID_AUC", (F.col("ROUND") == F.col("BEST_ROUND")).alias("BEST"))


def score_games_job(spark: SparkSession, data_dir: str, which: str = "all") -> DataFrame:
    """Home-win probabilities from a saved model for pending, completed or all games."""
    features = feature_table(spark, data_dir)
    train, _, fitted = encoded_sets(features)
    path = scratch_path(spark, "home_win_model")
    save_model(fit(train), path, fitted)
    model, encoding = load_model(spark, path)
    rows = splits.apply_encoding(features, encoding)
    pending = S.is_pending("PTS_home")
    if which == "pending":
        rows = rows.where(pending)
    elif which == "completed":
        rows = rows.where(~pending)
    return probability(model, rows).select("GAME_ID", "PROB")


def _calibrated_test(spark: SparkSession, data_dir: str, k: int = 5):
    train, test, fitted = encoded_sets(feature_table(spark, data_dir))
    vectors = vectors_of(train)
    params = stop_early(vectors)
    base = PipelineModel(stages=[*prepare_stages(), fit_vectors(vectors, params)])
    oof, _ = cross_validate(train, k, params)
    return base, fitted, oof, cut_lineage(probability(base, test))


def sigmoid_fits(oof: DataFrame, k: int) -> list[tuple[float, float]]:
    return [calibration.platt_fit(oof.where(F.col("FOLD") == i), "PROB", LABEL) for i in range(k)]


def sigmoid_calibrated(probs: DataFrame, fits: list) -> DataFrame:
    """``probs`` with ``CALIBRATED``, the mean of the folds' Platt scalings."""
    return probs.withColumn("CALIBRATED", sum(calibration.platt_apply(F.col("PROB"), a, b) for a, b in fits) / len(fits))


def isotonic_fits(oof: DataFrame, k: int) -> list[IsotonicRegressionModel]:
    return [calibration.isotonic_fit(oof.where(F.col("FOLD") == i), "PROB", LABEL) for i in range(k)]


def isotonic_calibrated(probs: DataFrame, fits: list[IsotonicRegressionModel]) -> DataFrame:
    """``probs`` with ``CALIBRATED``, the mean of the folds' isotonic maps."""
    out = probs
    for i, model in enumerate(fits):
        out = model.setFeaturesCol("PROB").setPredictionCol(f"_ISO{i}").transform(out)
    return out.select(*probs.columns, (sum(F.col(f"_ISO{i}") for i in range(len(fits))) / len(fits)).alias("CALIBRATED"))


def calibrate_sigmoid_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Platt scaling fitted on each fold's held-out scores, averaged over folds."""
    _, _, oof, test_probs = _calibrated_test(spark, data_dir, k)
    return sigmoid_calibrated(test_probs, sigmoid_fits(oof, k)).select("GAME_ID", "PROB", "CALIBRATED")


MODEL_ORDER = ["base", "isotonic", "sigmoid"]


def compare_calibrations(probs: DataFrame, sigmoid: list, isotonic: list[IsotonicRegressionModel]) -> DataFrame:
    """``MODEL, BRIER, LOG_LOSS, AUC_SCORE, SELECTED`` over the games of
    ``probs`` with a known result; the least Brier score is selected, the first
    in the order base, isotonic, sigmoid on ties."""
    known = labelled(probs)
    score = lambda df, name, column: df.select(F.lit(name).alias("MODEL"), F.col(column).alias("SCORE"), LABEL)
    scored = union_all(
        [
            score(known, "base", "PROB"),
            score(isotonic_calibrated(known, isotonic), "isotonic", "CALIBRATED"),
            score(sigmoid_calibrated(known, sigmoid), "sigmoid", "CALIBRATED"),
        ]
    )
    table = metrics.classifier_metrics(scored, "SCORE", LABEL, ["MODEL"]).select("MODEL", "BRIER", "LOG_LOSS", "AUC_SCORE")
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("MODEL"))
    best = table.agg(F.min_by("MODEL", F.struct("BRIER", order)).alias("_BEST"))
    return cut_lineage(attach_one_row(table, best).select(
        "MODEL", "BRIER", "LOG_LOSS", "AUC_SCORE", (F.col("MODEL") == F.col("_BEST")).alias("SELECTED")
    ))


def publish_model(
    base: PipelineModel, path: str, fitted: DataFrame, selected: str, sigmoid: list, isotonic: list[IsotonicRegressionModel], extra: dict | None = None
) -> None:
    """Save the model with the calibration that was selected for it."""
    details = {**(extra or {}), "selected": selected, "folds": len(isotonic), "platt": sigmoid if selected == "sigmoid" else None}
    save_model(base, path, fitted, details)
    if selected == "isotonic":
        for i, model in enumerate(isotonic):
            model.write().overwrite().save(f"{path}/isotonic/{i}")


def published_probability(spark: SparkSession, path: str, features: DataFrame) -> DataFrame:
    """``GAME_ID, PROB`` for each row of ``features`` by the model saved with
    ``publish_model``, calibrated as it was when it was selected."""
    model, encoding = load_model(spark, path)
    details = json.loads(spark.read.json(f"{path}/metadata").first()["details"])
    probs = probability(model, splits.apply_encoding(features, encoding)).select("GAME_ID", "PROB")
    if details["selected"] == "sigmoid":
        probs = sigmoid_calibrated(probs, details["platt"])
    elif details["selected"] == "isotonic":
        fits = [IsotonicRegressionModel.load(f"{path}/isotonic/{i}") for i in range(details["folds"])]
        probs = isotonic_calibrated(probs, fits)
    else:
        return probs
    return probs.select("GAME_ID", F.col("CALIBRATED").alias("PROB"))


def select_best_model_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compare base, isotonic and sigmoid test scores by Brier score; save the
    winner (first on ties) with its metrics and input schema."""
    base, fitted, oof, test_probs = _calibrated_test(spark, data_dir, k)
    sigmoid, isotonic = sigmoid_fits(oof, k), isotonic_fits(oof, k)
    result = compare_calibrations(test_probs, sigmoid, isotonic)
    chosen = result.where("SELECTED").first()
    figures = {c: chosen[c] for c in ("BRIER", "LOG_LOSS", "AUC_SCORE")}
    publish_model(base, scratch_path(spark, "published_model"), fitted, chosen["MODEL"], sigmoid, isotonic, {"metrics": figures})
    return result


def _tree_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Node table of the boosted trees, read from the saved model (one row per node)."""
    path = scratch_path(spark, "tree_dump")
    model.stages[-1].write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    # Tree metadata rows are (tree id, tree metadata, tree weight).
    weights = spark.read.parquet(f"{path}/treesMetadata").select(F.col("_1").alias("treeID"), F.col("_3").alias("WEIGHT"))
    return nodes.join(weights, "treeID").select(
        "treeID",
        "WEIGHT",
        F.col("nodeData.id").alias("ID"),
        F.col("nodeData.prediction").alias("PRED"),
        F.col("nodeData.gain").alias("GAIN"),
        F.col("nodeData.rawCount").alias("COUNT"),
        F.col("nodeData.leftChild").alias("LEFT"),
        F.col("nodeData.rightChild").alias("RIGHT"),
        F.col("nodeData.split.featureIndex").alias("FEATURE"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("THRESHOLD"),
    )


def tree_importance_job(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Top features of the trained model by split count and by total gain."""
    train, _, _ = encoded_sets(feature_table(spark, data_dir))
    nodes = _tree_nodes(spark, fit(train)).where(F.col("LEFT") >= 0)
    names = spark.createDataFrame(list(enumerate(input_columns())), "FEATURE int, FEATURE_NAME string")
    per = nodes.groupBy("FEATURE").agg(F.count(F.lit(1)).cast("long").alias("SPLITS"), F.sum("GAIN").alias("TOTAL_GAIN"))
    per = per.join(F.broadcast(names), "FEATURE")
    from pyspark.sql import Window

    by_split = Window.orderBy(F.desc("SPLITS"), "FEATURE")
    by_gain = Window.orderBy(F.desc("TOTAL_GAIN"), "FEATURE")
    # One row per used feature (at most the input width): a small window.
    ranked = per.select("FEATURE_NAME", "SPLITS", "TOTAL_GAIN", F.row_number().over(by_split).alias("SPLIT_RANK"), F.row_number().over(by_gain).alias("GAIN_RANK"))
    return ranked.where((F.col("SPLIT_RANK") <= top) | (F.col("GAIN_RANK") <= top)).select(
        F.col("FEATURE_NAME").alias("FEATURE"), "SPLITS", "TOTAL_GAIN", "SPLIT_RANK", "GAIN_RANK"
    )


# ------------------------------------------------------------- attributions


def _trees(nodes: pd.DataFrame) -> list:
    """Plain (weight, {id: (left, right, feature, threshold, prediction, cover)}) trees."""
    trees = []
    for _, g in nodes.groupby("treeID"):
        table = {
            int(r.ID): (
                int(r.LEFT),
                int(r.RIGHT),
                int(r.FEATURE),
                float(r.THRESHOLD) if r.THRESHOLD is not None and not pd.isna(r.THRESHOLD) else 0.0,
                float(r.PRED),
                float(r.COUNT),
            )
            for r in g.itertuples(index=False)
        }
        trees.append((float(g["WEIGHT"].iloc[0]), table))
    return trees


def shapley_frame(model: PipelineModel, rows: DataFrame, nodes: pd.DataFrame) -> DataFrame:
    """Per game: ``CONTRIBUTIONS`` (aligned with the model inputs), ``BIAS``
    and ``MARGIN``; contributions plus bias equal the margin.

    The trees are small (bounded by the number and depth of trees), so they
    travel with the task closure; rows are processed in Arrow batches.
    """
    width = len(input_columns())
    trees = _trees(nodes)
    # Ship the NumPy helper with the task instead of requiring the package on workers.
    cloudpickle.register_pickle_by_value(treeshap)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows).select(
        "GAME_ID", vector_to_array("features").alias("X")
    )

    def attribute(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["X"].to_numpy())
            phi, bias = treeshap.shapley(trees, x, width)
            yield pd.DataFrame(
                {"GAME_ID": pdf["GAME_ID"], "CONTRIBUTIONS": list(phi), "BIAS": bias, "MARGIN": phi.sum(axis=1) + bias}
            )

    schema = "GAME_ID long, CONTRIBUTIONS array<double>, BIAS double, MARGIN double"
    return prepared.mapInPandas(attribute, schema)


def _model_and_nodes(spark: SparkSession, train: DataFrame):
    model = fit(train)
    nodes = _tree_nodes(spark, model).toPandas()
    return model, nodes


def shapley_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game feature contributions of the trained model on the test season."""
    train, test, _ = encoded_sets(feature_table(spark, data_dir))
    model, nodes = _model_and_nodes(spark, train)
    return shapley_frame(model, test, nodes)


def attribution_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per feature for train against test, and
    for the early against the late half of the test season."""
    train, test, _ = encoded_sets(feature_table(spark, data_dir))
    model, nodes = _model_and_nodes(spark, train)
    half = F.when(F.col("HALF") == "early", "test_early").otherwise("test_late")
    halves = splits.split_at_median_date(test).select("GAME_ID", F.array(F.lit("test"), half).alias("COHORTS"))
    of_test = shapley_frame(model, test, nodes).join(halves, "GAME_ID")
    cohorts = union_all(
        [
            shapley_frame(model, train, nodes).select("CONTRIBUTIONS", F.lit("train").alias("COHORT")),
            of_test.select("CONTRIBUTIONS", F.explode("COHORTS").alias("COHORT")),
        ]
    )
    names = input_columns()
    long = cohorts.select("COHORT", F.posexplode("CONTRIBUTIONS").alias("_I", "_C"))
    per = long.groupBy("COHORT", "_I").agg(F.avg(F.abs("_C")).alias("MEAN_ABS"))
    name_df = spark.createDataFrame(list(enumerate(names)), "_I int, FEATURE string")
    wide = per.join(F.broadcast(name_df), "_I").groupBy("FEATURE").pivot("COHORT", ["train", "test", "test_early", "test_late"]).agg(F.first("MEAN_ABS"))
    return wide.select(
        "FEATURE",
        F.col("train").alias("TRAIN"),
        F.col("test").alias("TEST"),
        F.col("test_early").alias("TEST_EARLY"),
        F.col("test_late").alias("TEST_LATE"),
    )
