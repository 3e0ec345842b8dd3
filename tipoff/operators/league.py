"""League-wide daily means of per-team values, and values relative to them.

Each team's latest value is carried forward day by day from its first to its
last game day (a team leaves after its last game); the league mean of a day
is the unweighted mean over teams carrying a non-null value that day.

Rather than exploding every team over every day, each team's value of a day
is added on that day and taken away on the day of the team's next game, or
after its last game day.  Summing these changes per day and taking running
sums over the calendar gives the daily sums and counts.  The sums are exact
decimals, so add-then-remove leaves no rounding residue; only the final mean
is a double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.sequence import number_rows

EXACT = "decimal(38,18)"


def league_daily_long(
    rows: DataFrame,
    values: Sequence[str],
    team_keys: Sequence[str] = ("TEAM1",),
    group_keys: Sequence[str] = (),
    day: str = "GAME_DATE_EST",
    game_id: str = "GAME_ID",
    until: str | None = None,
    every_day: bool = True,
) -> DataFrame:
    """Daily league means in long form: one row per (group, day, ``NAME``)
    from the group's first to last game day, with ``LEAGUE_AVG``; only days
    with games unless ``every_day``.

    ``rows`` hold one row per team game with the ``values`` columns.  When a
    team has several games on a day, the highest game id holds the day's
    value.  ``until`` names an existing column with the day of the team's next
    row in (day, game id) order, see :func:`~tipoff.operators.sequence.number_rows`.
    """
    team_keys, group_keys, values = list(team_keys), list(group_keys), list(values)
    keys = team_keys + [k for k in group_keys if k not in team_keys]
    if until is None:
        until = "_UNTIL"
        rows = number_rows(rows, keys, [day, game_id], day, "_LPOS", game_id, until)
    # A value that is replaced on its own day never counts.
    standing = rows.where(F.col(until).isNull() | (F.col(until) != F.col(day))).select(
        *group_keys,
        F.array(
            F.struct(F.col(day).alias("_DAY"), F.lit(1).alias("_SIGN")),
            F.struct(F.coalesce(until, F.date_add(day, 1)).alias("_DAY"), F.lit(-1).alias("_SIGN")),
        ).alias("_CHANGES"),
        *[F.col(v).cast(EXACT).alias(f"_V{i}") for i, v in enumerate(values)],
    )
    changes = standing.select(*group_keys, F.inline("_CHANGES"), *[f"_V{i}" for i in range(len(values))])
    if every_day:
        bounds = rows.groupBy(*group_keys).agg(F.min(day).alias("_FIRST"), F.max(day).alias("_END"))
        calendar = bounds.select(*group_keys, F.explode(F.sequence("_FIRST", "_END")).alias("_DAY"), F.lit(0).alias("_SIGN"))
        changes = changes.unionByName(calendar, allowMissingColumns=True)
    added = F.col("_SIGN") == 1
    daily = changes.groupBy(*group_keys, "_DAY").agg(
        F.max(F.col("_SIGN") >= 0).alias("_IN"),
        *[F.sum(F.when(added, F.col(f"_V{i}")).otherwise(-F.col(f"_V{i}"))).alias(f"_DV{i}") for i in range(len(values))],
        *[F.sum(F.when(F.col(f"_V{i}").isNotNull(), F.col("_SIGN"))).alias(f"_DC{i}") for i in range(len(values))],
    )
    # One value column from here on: the plan no longer grows with the values.
    each = ", ".join(f"'{v}', _DV{i}, _DC{i}" for i, v in enumerate(values))
    long = daily.select(*group_keys, "_DAY", "_IN", F.expr(f"stack({len(values)}, {each}) AS (NAME, _DV, _DC)"))
    # One window partition per (group, value): its rows are the calendar days.
    w = Window.partitionBy(*group_keys, "NAME").orderBy("_DAY").rowsBetween(Window.unboundedPreceding, 0)
    total, count = F.sum("_DV").over(w), F.sum("_DC").over(w)
    out = long.select(
        *group_keys,
        F.col("_DAY").alias(day),
        "NAME",
        "_IN",
        F.when(count > 0, total.cast("double") / count).alias("LEAGUE_AVG"),
    )
    # The day after a team's last game can lie outside the calendar.
    return out.where("_IN").drop("_IN")


def league_daily_avg(
    rows: DataFrame,
    values: Sequence[str],
    team_keys: Sequence[str] = ("TEAM1",),
    group_keys: Sequence[str] = (),
    day: str = "GAME_DATE_EST",
    game_id: str = "GAME_ID",
    until: str | None = None,
    suffix: str = "_LEAGUE_AVG",
    every_day: bool = True,
) -> DataFrame:
    """Daily league means as one row per (group, day) with a
    ``<value><suffix>`` column per value (a pivot of the daily long table)."""
    long = league_daily_long(rows, values, team_keys, group_keys, day, game_id, until, every_day)
    wide = long.groupBy(*group_keys, day).pivot("NAME", list(values)).agg(F.first("LEAGUE_AVG"))
    return wide.select(*group_keys, day, *[F.col(f"`{v}`").alias(f"{v}{suffix}") for v in values])


def minus_league_avg(
    rows: DataFrame,
    league: DataFrame,
    values: Sequence[str],
    group_keys: Sequence[str] = (),
    day: str = "GAME_DATE_EST",
    suffix: str = "_MINUS_LEAGUE_AVG",
    league_suffix: str = "_LEAGUE_AVG",
) -> DataFrame:
    """Each value minus the league mean of it on the row's day; null when
    either is missing.  The daily table is bounded by the calendar, so the
    join is left to adaptive execution to broadcast by its measured size."""
    joined = rows.join(league, on=[*group_keys, day], how="left")
    return joined.select(
        *rows.columns,
        *[(F.col(v) - F.col(f"{v}{league_suffix}")).alias(f"{v}{suffix}") for v in values],
    )
