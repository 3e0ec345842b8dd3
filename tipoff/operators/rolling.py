"""Leakage-free per-team rolling means and streaks.

Every feature of a row uses only rows strictly before it in its series,
ordered by (date, game id), across season boundaries.  A mean over the last
``n`` rows is null until ``n`` earlier rows exist and all of them carry the
measure.  Streaks are signed run lengths ending at the previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.operators.sequence import BLK, look_back, number_rows, previous_run, running
from tipoff.session import cut_lineage


def series_features(
    df: DataFrame,
    keys: Sequence[str],
    means: dict[str, tuple[Column, int]] | None = None,
    streaks: dict[str, str] | None = None,
    pos: str = "POS",
    order: Sequence[str] = spec.ORDER,
    bucket: str = "GAME_DATE_EST",
    ids: str | None = "GAME_ID",
    until: str | None = None,
) -> DataFrame:
    """Add rolling means and streaks over each key's series.

    ``means`` maps an output name to (measure column, n); ``streaks`` maps an
    output name to a 0/1 column.  The row's position in its series is kept in
    ``pos``, and the day of the series' next row in ``until``, if named.
    """
    means, streaks = means or {}, streaks or {}
    keys = list(keys)
    numbered = number_rows(df, keys, order, bucket, pos, ids, until)
    depth = max([n for _, n in means.values()] + [2])
    xs = sorted(set(streaks.values()))

    def build(w):
        cols = []
        for name, (c, n) in means.items():
            frame = w.rowsBetween(-n, -1)
            cols.append(F.when(F.count(c).over(frame) == n, F.avg(c).over(frame)).alias(name))
        for x in xs:
            cols += previous_run(x, pos)(w)
        return cols

    out = look_back(numbered, keys, depth, build, pos)
    if xs:
        out = running(out, keys, maxes={f"_RS_{x}": F.col(f"_START_{x}") for x in xs}, pos=pos)
        for name, x in streaks.items():
            p1 = F.col(f"_P_{x}")
            length = F.col(pos) - F.col(f"_RS_{x}") + 1
            value = F.when((F.col(pos) == 0) | p1.isNull(), F.lit(0)).otherwise(
                length * F.when(p1 == 1, 1).otherwise(-1)
            )
            out = out.withColumn(name, value.cast("int"))
        out = out.drop(*[f"_{t}_{x}" for x in xs for t in ("P", "START", "RS")])
    return out.drop(BLK)


def mean_name(measure: str, n: int) -> str:
    return f"{measure}_{n}"


def measure_means(windows: Sequence[int], measures: Sequence[str] = spec.MEASURES) -> dict[str, tuple[Column, int]]:
    return {mean_name(m, n): (F.col(spec.MEASURE_COLUMN[m]), n) for m in measures for n in windows}


def role_means(team_rows: DataFrame, windows: Sequence[int] = spec.ROLE_WINDOWS) -> DataFrame:
    """Means of the seven measures over each team's previous games in the
    same role (home or away); columns ``<MEASURE>_<n>``."""
    return series_features(team_rows, ["TEAM1", "TEAM1_home"], measure_means(windows), pos="POS_ROLE")


def all_means(team_rows: DataFrame, windows: Sequence[int] = spec.ALL_WINDOWS) -> DataFrame:
    """Means of the seven measures over each team's previous games at any venue,
    with the day of the team's next game in ``UNTIL``."""
    return series_features(team_rows, ["TEAM1"], measure_means(windows), pos="POS_ALL", until="UNTIL")


def matchup_rates(team_rows: DataFrame, windows: Sequence[int] = spec.ROLE_WINDOWS) -> DataFrame:
    """Win rate in the previous n meetings with the same opponent, either venue;
    columns ``WIN_RATE_<n>``."""
    means = {f"WIN_RATE_{n}": (F.col("TEAM1_win"), n) for n in windows}
    return series_features(team_rows, ["TEAM1", "TEAM2"], means, pos="POS_MATCHUP")


STREAK_KINDS = {
    # kind: (series keys, 0/1 column)
    "WIN": (["TEAM1"], "TEAM1_win"),
    "ROLE_WIN": (["TEAM1", "TEAM1_home"], "TEAM1_win"),
    "VENUE": (["TEAM1"], "TEAM1_home"),
    "MATCHUP": (["TEAM1", "TEAM2"], "TEAM1_win"),
}


def streaks(team_rows: DataFrame) -> DataFrame:
    """All four streak kinds as columns ``STREAK_<KIND>``.

    Kinds sharing a series are computed in one pass over it.
    """
    out = team_rows
    by_keys: dict[tuple[str, ...], dict[str, str]] = {}
    for kind, (keys, x) in STREAK_KINDS.items():
        by_keys.setdefault(tuple(keys), {})[f"STREAK_{kind}"] = x
    for i, (keys, outs) in enumerate(by_keys.items()):
        # Each pass reads its input twice (counts and rows); materialising
        # between passes keeps earlier passes from being recomputed.
        out = cut_lineage(series_features(out, list(keys), streaks=outs, pos=f"_POS{i}").drop(f"_POS{i}"))
    return out


def to_long(df: DataFrame, ids: Sequence[str], cols: dict[str, tuple], labels: Sequence[str], value: str) -> DataFrame:
    """Unpivot ``cols`` (name -> label tuple) into rows of ``labels`` and ``value``."""
    parts = []
    for name, lab in cols.items():
        parts += [repr(v) if isinstance(v, str) else str(v) for v in lab] + [f"`{name}`"]
    expr = f"stack({len(cols)}, {', '.join(parts)}) as ({', '.join([*labels, value])})"
    return df.select(*ids, F.expr(expr))
