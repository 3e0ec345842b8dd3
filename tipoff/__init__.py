"""tipoff: Spark-native analytics for dated head-to-head contests.

The library cleans and merges game results, builds leakage-free rolling,
streak, matchup and league-relative features, profiles data quality, trains
and calibrates win-probability models with Spark ML and reports prediction
accuracy over time.  Every operator is a ``DataFrame -> DataFrame`` function;
the ``plans`` package wires them into jobs that read a folder of tables.
"""

__all__ = ["spec", "session"]
