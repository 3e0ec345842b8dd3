"""The leakage-free feature table: one row per game, 245 columns.

Plan: stack each game into two team rows (no shuffle); compute the role,
all-games and matchup series features, each from the few columns its series
needs and numbered and windowed in bounded blocks; join both sides' features to
the game's own columns; then subtract the league's daily means, which are few
enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.operators import rolling
from tipoff.operators.league import league_daily_avg
from tipoff.operators.stack import stack_sides
from tipoff.session import cut_lineage

ROLE_MEASURES = ["HOME_WIN"] + spec.SIDE_STATS
ROLE_MEANS = [f"R_{m}_{n}" for m in ROLE_MEASURES for n in spec.ROLE_WINDOWS]
ALL_STAT_MEANS = [f"A_{s}_{n}" for s in spec.SIDE_STATS for n in spec.ALL_WINDOWS]
MINUS = "_MINUS_LEAGUE_AVG"
TEAM_ROW = ["GAME_ID", "GAME_DATE_EST", "TEAM1_home"]


def role_features(rows: DataFrame) -> DataFrame:
    """Per team row ``R_<m>_<n>``, the means over the team's games in the same
    role (``HOME_WIN`` is the game's home result, so for visitors it is their
    loss rate), ``R_STREAK`` and ``UNTIL``, the day of its next game in the role."""
    home_win = F.when(F.col("TEAM1_home") == 1, F.col("TEAM1_win")).otherwise(F.lit(1) - F.col("TEAM1_win"))
    means = {f"R_{m}_{n}": (F.col(m), n) for m in ROLE_MEASURES for n in spec.ROLE_WINDOWS}
    slim = rows.select(*TEAM_ROW, "TEAM1", "TEAM1_win", home_win.alias("HOME_WIN"), *spec.SIDE_STATS)
    out = rolling.series_features(slim, ["TEAM1", "TEAM1_home"], means, {"R_STREAK": "TEAM1_win"}, until="UNTIL")
    return cut_lineage(out.select(*TEAM_ROW, "UNTIL", "R_STREAK", *means))


def all_games_features(rows: DataFrame) -> DataFrame:
    """Per team row ``A_<m>_<n>``, the means over all the team's games,
    ``A_WIN_STREAK``, ``A_VENUE_STREAK`` and ``UNTIL``, the day of its next game."""
    means = {f"A_{m}_{n}": (F.col(spec.MEASURE_COLUMN[m]), n) for m in spec.MEASURES for n in spec.ALL_WINDOWS}
    streaks = {"A_WIN_STREAK": "TEAM1_win", "A_VENUE_STREAK": "TEAM1_home"}
    slim = rows.select(*TEAM_ROW, "TEAM1", "TEAM1_win", *spec.SIDE_STATS)
    out = rolling.series_features(slim, ["TEAM1"], means, streaks, until="UNTIL")
    return cut_lineage(out.select(*TEAM_ROW, "UNTIL", *streaks, *means))


def matchup_features(rows: DataFrame) -> DataFrame:
    """Per team row ``M_<n>``, the win rates against the same opponent, and ``M_STREAK``."""
    rates = {f"M_{n}": (F.col("TEAM1_win"), n) for n in spec.ROLE_WINDOWS}
    slim = rows.select(*TEAM_ROW, "TEAM1", "TEAM2", "TEAM1_win")
    out = rolling.series_features(slim, ["TEAM1", "TEAM2"], rates, {"M_STREAK": "TEAM1_win"})
    return out.select(*TEAM_ROW, *rates, "M_STREAK")


def _side_columns(side: str) -> list[tuple[str, str]]:
    """(team-frame column, feature-table name) pairs of one side, in table order."""
    if side == "home":
        loc, sfx, flag = "HOME", "home", "_home"
    else:
        loc, sfx, flag = "VISITOR", "away", "_away"
    role = [("R_STREAK", f"{loc}_TEAM_WIN_STREAK")]
    role += [(f"R_HOME_WIN_{n}", f"{loc}_TEAM_WINS_AVG_LAST_{n}_{loc}") for n in spec.ROLE_WINDOWS]
    role += [
        (f"R_{s}_{n}", f"{loc}_{s}{flag}_AVG_LAST_{n}_{loc}") for s in spec.SIDE_STATS for n in spec.ROLE_WINDOWS
    ]
    minus_measures = (["HOME_WIN"] if side == "away" else []) + spec.SIDE_STATS
    minus = []
    for m in minus_measures:
        for n in spec.ROLE_WINDOWS:
            base = f"{loc}_TEAM_WINS_AVG_LAST_{n}_{loc}" if m == "HOME_WIN" else f"{loc}_{m}{flag}_AVG_LAST_{n}_{loc}"
            minus.append((f"R_{m}_{n}_MINUS_LEAGUE_AVG", f"{base}_MINUS_LEAGUE_AVG"))
    return role + minus


def _all_columns(x: str) -> list[tuple[str, str]]:
    cols = [("A_WIN_STREAK", f"WIN_STREAK_{x}"), ("A_VENUE_STREAK", f"HOME_AWAY_STREAK_{x}")]
    cols += [(f"A_WIN_{n}", f"TEAM1_win_AVG_LAST_{n}_ALL_{x}") for n in spec.ALL_WINDOWS]
    cols += [(f"A_{s}_{n}", f"{s}_AVG_LAST_{n}_ALL_{x}") for s in spec.SIDE_STATS for n in spec.ALL_WINDOWS]
    cols += [
        (f"A_{s}_{n}_MINUS_LEAGUE_AVG", f"{s}_AVG_LAST_{n}_ALL_MINUS_LEAGUE_AVG_{x}")
        for s in spec.SIDE_STATS
        for n in spec.ALL_WINDOWS
    ]
    return cols


MATCHUP_COLUMNS = [(f"M_{n}", f"MATCHUP_WINPCT_{n}_x") for n in spec.ROLE_WINDOWS] + [
    ("M_STREAK", "MATCHUP_WIN_STREAK_x")
]


def difference_names() -> list[str]:
    """Paired all-games features differenced as ``<name>_x_minus_y``."""
    names = ["WIN_STREAK", "HOME_AWAY_STREAK"]
    names += [f"TEAM1_win_AVG_LAST_{n}_ALL" for n in spec.ALL_WINDOWS]
    names += [f"{s}_AVG_LAST_{n}_ALL" for s in spec.SIDE_STATS for n in spec.ALL_WINDOWS]
    return names


def feature_columns() -> list[str]:
    """The 245 feature-table columns in order."""
    base = list(spec.BASE_GAME_COLUMNS) + ["TARGET", "MONTH"]
    home = _side_columns("home")
    away = _side_columns("away")
    home_role, home_minus = home[:22], home[22:]
    away_role, away_minus = away[:22], away[22:]
    names = base + [n for _, n in home_role + home_minus + away_role + away_minus]
    names += [n for _, n in MATCHUP_COLUMNS]
    names += [n for _, n in _all_columns("x")] + [n for _, n in _all_columns("y")]
    names += [f"{n}_x_minus_y" for n in difference_names()]
    return names


POST_GAME = list(spec.POST_GAME_COLUMNS)


def model_input_columns() -> list[str]:
    """Pre-game columns a model may see: no post-game stats, result, target,
    date or id."""
    drop = set(POST_GAME) | {"TARGET", "GAME_DATE_EST", "GAME_ID"}
    return [c for c in feature_columns() if c not in drop]


def _prefixed(df: DataFrame, prefix: str, key: str, name: str) -> DataFrame:
    """``key`` as ``name``, and the feature columns with ``prefix``."""
    features = [c for c in df.columns if c not in (*TEAM_ROW, "UNTIL")]
    return df.select(F.col(key).alias(name), *[F.col(c).alias(f"{prefix}{c}") for c in features])


def _value(side: str, source: str) -> Column:
    """A side's feature; ``<source>_MINUS_LEAGUE_AVG`` less the league mean of its day."""
    value = source.removesuffix(MINUS)
    league = f"{side}L_{value}" if value.startswith("R_") else f"L_{value}"
    return F.col(side + value) - F.col(league) if source.endswith(MINUS) else F.col(side + value)


def build_features(games: DataFrame, stored: bool = False) -> DataFrame:
    """Clean games (one row per game) to the 245-column feature table.

    ``stored`` is for tables that are read several times: the means and streaks
    are written once, and the columns that compare them are computed when read.
    """
    # Every series reads the games, and some of them twice.
    games = cut_lineage(games.select(*spec.BASE_GAME_COLUMNS))
    rows = stack_sides(games)
    role, overall, matchup = role_features(rows), all_games_features(rows), matchup_features(rows)
    role_league = league_daily_avg(role, ROLE_MEANS, group_keys=["TEAM1_home"], until="UNTIL", suffix="", every_day=False)
    league = league_daily_avg(overall, ALL_STAT_MEANS, until="UNTIL", suffix="", every_day=False)
    # A game has features only if both of its teams are known.
    known = F.col("HOME_TEAM_ID").isNotNull() & F.col("VISITOR_TEAM_ID").isNotNull()
    wide = games.withColumn("_GAME", F.when(known, F.col("GAME_ID")))
    for side, home in (("H_", 1), ("V_", 0)):
        for features in (role, overall) + ((matchup,) if home else ()):
            wide = wide.join(_prefixed(features.where(F.col("TEAM1_home") == home), side, "GAME_ID", "_GAME"), "_GAME", "left")
    wide = wide.drop("_GAME")
    if stored:
        wide, role_league, league = (cut_lineage(df) for df in (wide, role_league, league))
    # League means have one row per day with games, so they are broadcast.
    wide = wide.withColumn("_DAY", F.col("GAME_DATE_EST"))
    for means, prefix in (
        (role_league.where("TEAM1_home = 1"), "H_L_"),
        (role_league.where("TEAM1_home = 0"), "V_L_"),
        (league, "L_"),
    ):
        wide = wide.join(F.broadcast(_prefixed(means, prefix, "GAME_DATE_EST", "_DAY")), "_DAY", "left")
    sides = [("H_", _side_columns("home") + MATCHUP_COLUMNS + _all_columns("x")), ("V_", _side_columns("away") + _all_columns("y"))]
    named = wide.select(
        *spec.BASE_GAME_COLUMNS,
        F.col("HOME_TEAM_WINS").alias("TARGET"),
        F.month("GAME_DATE_EST").alias("MONTH"),
        *[_value(side, source).alias(name) for side, columns in sides for source, name in columns],
    )
    diffs = [(F.col(f"{n}_x") - F.col(f"{n}_y")).alias(f"{n}_x_minus_y") for n in difference_names()]
    return named.select("*", *diffs).select(*feature_columns())
