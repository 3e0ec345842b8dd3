"""Spearman rank correlations: between game stats, and of rolling features
against the home-win target, over all seasons and recent periods.

Spearman's rho is the Pearson correlation of average ranks.  Ranks come from
cumulative counts of distinct values per column; the per-row ranks are then
joined back by value and the correlations are one grouped aggregate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.operators import rolling
from tipoff.operators.profile import average_ranks, pearson
from tipoff.operators.rolling import to_long
from tipoff.plans.games import cleaned_games, team_games_job
from tipoff.session import cut_lineage

PAIR_COLUMNS = spec.GAME_STATS + ["HOME_TEAM_WINS"]


def spearman_pairs(rows: DataFrame, columns: list[str], row_id: str, top: int = 30) -> DataFrame:
    """Rho of every unordered pair of ``columns`` on complete rows; the
    ``top`` highest and lowest pairs.  Undefined pairs are left out."""
    complete = rows.where(F.greatest(*[F.col(c).isNull() for c in columns]) == F.lit(False))
    long = to_long(
        complete.select(row_id, *[F.col(c).cast("double").alias(c) for c in columns]),
        [row_id],
        {c: (c,) for c in columns},
        ["COL"],
        "VALUE",
    )
    ranks = average_ranks(long, ["COL"])
    ranked = long.join(ranks, ["COL", "VALUE"]).groupBy(row_id).pivot("COL", columns).agg(F.first("RANK"))
    pairs = [tuple(sorted(p)) for p in combinations(columns, 2)]
    # Covariance per pair and deviation per column in one aggregate; rho is
    # their ratio, null for a constant column.
    moments = ranked.agg(
        *[F.covar_pop(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in columns],
    )
    one = moments.select(
        *[F.try_divide(F.col(f"c{i}"), F.col(f"s_{a}") * F.col(f"s_{b}")).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]
    )
    long_rho = to_long(one, [], {f"p{i}": p for i, p in enumerate(pairs)}, ["COL_A", "COL_B"], "RHO").where(
        F.col("RHO").isNotNull()
    )
    hi = Window.orderBy(F.desc("RHO"), "COL_A", "COL_B")
    lo = Window.orderBy(F.asc("RHO"), "COL_A", "COL_B")
    # At most 78 pairs: a single-partition window here is over pair results, not data rows.
    ordered = long_rho.select("*", F.row_number().over(hi).alias("_HI"), F.row_number().over(lo).alias("_LO"))
    tops = ordered.where(F.col("_HI") <= top).select(F.lit("top").alias("RANK_TYPE"), "COL_A", "COL_B", "RHO")
    bottoms = ordered.where(F.col("_LO") <= top).select(F.lit("bottom").alias("RANK_TYPE"), "COL_A", "COL_B", "RHO")
    return tops.unionByName(bottoms)


def spearman_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest and weakest rank correlations among the game stats and result."""
    return spearman_pairs(cleaned_games(spark, data_dir), PAIR_COLUMNS, "GAME_ID")


def spearman_with_target(long: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: rho of ``VALUE`` against ``TARGET`` over rows where both
    are present, and the number of such pairs."""
    pairs = long.where(F.col("VALUE").isNotNull() & F.col("TARGET").isNotNull())
    vr = average_ranks(pairs, group, "VALUE").withColumnRenamed("RANK", "_RV")
    tr = average_ranks(pairs, group, "TARGET").withColumnRenamed("RANK", "_RT")
    joined = pairs.join(vr, [*group, "VALUE"]).join(tr, [*group, "TARGET"])
    return joined.groupBy(*group).agg(
        pearson(F.col("_RV"), F.col("_RT")).alias("RHO"), F.count(F.lit(1)).cast("long").alias("PAIRS")
    )


def home_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-games rolling means of home sides with the game's result as TARGET,
    long: (GAME_ID, SEASON, FEATURE, VALUE, TARGET)."""
    wide = rolling.all_means(team_games_job(spark, data_dir)).where(F.col("TEAM1_home") == 1)
    cols = {rolling.mean_name(m, n): (f"{m}_{n}",) for m in spec.MEASURES for n in spec.ALL_WINDOWS}
    long = to_long(wide.withColumn("TARGET", F.col("TEAM1_win").cast("double")), ["GAME_ID", "SEASON", "TARGET"], cols, ["FEATURE"], "VALUE")
    return cut_lineage(long.withColumn("VALUE", F.col("VALUE").cast("double")))


def spearman_vs_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each home-side rolling mean with the home result."""
    out = spearman_with_target(home_feature_rows(spark, data_dir), ["FEATURE"])
    return out.where(F.col("RHO").isNotNull())


def spearman_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-target rank correlations over all seasons, the last five and the last one."""
    long = home_feature_rows(spark, data_dir)
    seasons = long.select("SEASON").distinct()
    order = Window.orderBy(F.desc("SEASON"))
    # One row per season present: a window over that short list.
    recent = seasons.select("SEASON", F.row_number().over(order).alias("_R"))
    tagged = long.join(F.broadcast(recent), "SEASON").select(
        "*",
        F.explode(
            F.array(
                F.lit("ALL"),
                F.when(F.col("_R") <= 5, F.lit("LAST5")),
                F.when(F.col("_R") == 1, F.lit("LAST1")),
            )
        ).alias("PERIOD"),
    ).where(F.col("PERIOD").isNotNull())
    rho = spearman_with_target(tagged, ["PERIOD", "FEATURE"])
    wide = rho.groupBy("FEATURE").pivot("PERIOD", ["ALL", "LAST5", "LAST1"]).agg(F.first("RHO"))
    return wide.select(
        "FEATURE", F.col("ALL").alias("RHO_ALL"), F.col("LAST5").alias("RHO_LAST5"), F.col("LAST1").alias("RHO_LAST1")
    )
