"""Raw table readers with explicit schemas.

Columns are always bound by name: Parquet binds by field name, and CSV files
are read as text with their header and then selected and cast by name, since a
schema handed to the CSV reader would bind by position.  Each reader can add
the row's place in its file (``_FILE``, ``_ROW``) because several cleaning
rules keep "the first row in file order".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GAMES = _schema(
    [
        ("GAME_DATE_EST", T.DateType()),
        ("GAME_ID", L),
        ("GAME_STATUS_TEXT", S),
        ("HOME_TEAM_ID", L),
        ("VISITOR_TEAM_ID", L),
        ("SEASON", I),
        ("TEAM_ID_home", L),
        ("PTS_home", I),
        ("FG_PCT_home", D),
        ("FT_PCT_home", D),
        ("FG3_PCT_home", D),
        ("AST_home", I),
        ("REB_home", I),
        ("TEAM_ID_away", L),
        ("PTS_away", I),
        ("FG_PCT_away", D),
        ("FT_PCT_away", D),
        ("FG3_PCT_away", D),
        ("AST_away", I),
        ("REB_away", I),
        ("HOME_TEAM_WINS", I),
        ("LOADED_AT", T.TimestampType()),
    ]
)

PLAYER_STATS = [
    "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT",
    "OREB", "DREB", "REB", "AST", "STL", "BLK", "TO", "PF", "PTS", "PLUS_MINUS",
]

PLAYER_LINES = _schema(
    [
        ("GAME_ID", L),
        ("TEAM_ID", L),
        ("TEAM_ABBREVIATION", S),
        ("TEAM_CITY", S),
        ("PLAYER_ID", L),
        ("PLAYER_NAME", S),
        ("NICKNAME", S),
        ("START_POSITION", S),
        ("COMMENT", S),
        ("MIN", S),
        *[(c, D) for c in PLAYER_STATS],
    ]
)

STANDINGS = _schema(
    [
        ("TEAM_ID", L),
        ("LEAGUE_ID", I),
        ("SEASON_ID", I),
        ("STANDINGSDATE", T.DateType()),
        ("CONFERENCE", S),
        ("TEAM", S),
        ("G", I),
        ("W", I),
        ("L", I),
        ("W_PCT", D),
        ("HOME_RECORD", S),
        ("ROAD_RECORD", S),
        ("RETURNTOPLAY", D),
    ]
)

TEAMS = _schema(
    [
        ("TEAM_ID", L),
        ("LEAGUE_ID", I),
        ("ABBREVIATION", S),
        ("NICKNAME", S),
        ("CITY", S),
        ("TEAM_NAME", S),
        ("CONFERENCE", S),
        ("YEARFOUNDED", I),
        ("ARENA", S),
        ("ARENACAPACITY", I),
    ]
)

FEED_TEXT_COLUMNS = [
    "TEAM", "MATCHUP", "GAME_DATE", "WL", "MIN", "PTS", "FGM", "FGA", "FG_PCT",
    "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB",
    "AST", "STL", "BLK", "TOV", "PF", "PLUS_MINUS", "TEAM_ID", "GAME_ID",
]

BOXSCORE_FEED = _schema([*[(c, S) for c in FEED_TEXT_COLUMNS], ("FETCHED_AT", T.TimestampType())])

WEB_PAGES = _schema(
    [("page_id", L), ("url", S), ("fetched_at", T.TimestampType()), ("html", S)]
)

SCHEMAS: dict[str, T.StructType] = {
    "games": GAMES,
    "player_lines": PLAYER_LINES,
    "standings": STANDINGS,
    "teams": TEAMS,
    "boxscore_feed": BOXSCORE_FEED,
    "web_pages": WEB_PAGES,
}


def _cast_text(c: Column, dtype: T.DataType) -> Column:
    """Cast CSV text to ``dtype``; integers go through double so '104.0' reads."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c.try_cast(D).try_cast(dtype)
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    with_position: bool = False,
) -> DataFrame:
    """Read one table, binding columns by header or field name.

    ``with_position`` adds ``_FILE`` and ``_ROW``, the row's file and its
    index in that file, for "first in file order" rules.
    """
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        cols = [F.col(f.name) for f in schema.fields]
        if with_position:
            cols += [
                F.col("_metadata.file_path").alias("_FILE"),
                F.col("_metadata.row_index").alias("_ROW"),
            ]
        return df.select(*cols)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        cols = [
            (_cast_text(F.col(f"`{f.name}`"), f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
        if with_position:
            # CSV has no row index column; the generated id grows with file order.
            cols += [F.col("_metadata.file_path").alias("_FILE"), F.monotonically_increasing_id().alias("_ROW")]
        return raw.select(*cols)
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load(spark: SparkSession, data_dir: str, name: str, with_position: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.<fmt>``."""
    return read_table(spark, table_path(data_dir, name, fmt), SCHEMAS[name], fmt, with_position)


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headered CSV table; ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
