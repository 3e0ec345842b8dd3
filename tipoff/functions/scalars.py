"""Column builders for the scalar rules of the game data.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipoff import spec


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_preseason(game_id: str | Column = "GAME_ID") -> Column:
    """Preseason games have type digit 1, so their id is below 2*10^15."""
    return col(game_id) < F.lit(spec.PRESEASON_BELOW)


def playoff_flag(game_id: str | Column = "GAME_ID") -> Column:
    """1 for postseason games (type digit 3 and above), else 0."""
    return (col(game_id) >= F.lit(spec.POSTSEASON_FROM)).cast("int")


def parse_record(record: str | Column) -> tuple[Column, Column, Column]:
    """``"W-L"`` text to wins, losses and ``W / (W + L)``.

    The rate is null when both counts are 0 or the text does not parse.
    """
    r = F.trim(col(record))
    ok = r.rlike(r"^[0-9]+-[0-9]+$")
    w = F.when(ok, F.split_part(r, F.lit("-"), F.lit(1)).try_cast("int"))
    lo = F.when(ok, F.split_part(r, F.lit("-"), F.lit(2)).try_cast("int"))
    rate = F.try_divide(w.cast("double"), (w + lo).cast("double"))
    rate = F.when((w + lo) > 0, rate)
    return w, lo, rate


def parse_minutes(minutes: str | Column) -> Column:
    """Played time as decimal minutes.

    ``m:s`` is ``m + s/60``; a plain number is read as is; the absolute value
    is taken last, so ``-5`` gives 5 and ``-5:30`` gives 4.5.  Unparseable
    text gives null.
    """
    m = F.trim(col(minutes))
    mins = F.split_part(m, F.lit(":"), F.lit(1)).try_cast("double")
    secs = F.split_part(m, F.lit(":"), F.lit(2)).try_cast("double")
    value = F.when(m.contains(":"), mins + secs / 60).otherwise(m.try_cast("double"))
    return F.abs(value)


def start_position(minutes: str | Column, position: str | Column) -> Column:
    """``NP`` when no minutes were recorded, else the position, else ``NS``."""
    return F.when(col(minutes).isNull(), F.lit("NP")).otherwise(F.coalesce(col(position), F.lit("NS")))


def conference_code(conference: str | Column) -> Column:
    """0 for exactly ``East``, 1 for anything else (case matters)."""
    return F.when(col(conference) == F.lit("East"), 0).otherwise(1)


def season_from_game_code(code: str | Column) -> Column:
    """Season of an 18-character game id: ``2000 +`` characters 4-5."""
    return (F.lit(2000) + F.substring(col(code), 4, 2).try_cast("int")).cast("int")


def coerce_numeric(text: str | Column, dtype: str = "double") -> Column:
    """Displayed number to a value: null or a lone ``-`` is 0, ``-5`` stays -5."""
    t = F.trim(col(text))
    return F.when(t.isNull() | (t == F.lit("-")), F.lit(0).cast(dtype)).otherwise(t.try_cast("double").try_cast(dtype))


def parse_date_text(text: str | Column) -> Column:
    """A date written ``MM/DD/YYYY`` or ``YYYY-MM-DD``."""
    t = F.trim(col(text))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("MM/dd/yyyy")).cast("date"),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"),
    )


def season_of_date(day: str | Column) -> Column:
    """Season of a date: its year, less 1 for January to September."""
    d = col(day)
    return (F.year(d) - F.when(F.month(d) < 10, 1).otherwise(0)).cast("int")


def season_phases(day: str | Column) -> Column:
    """Competition phases running on a date.

    July-September none; October-March regular season; April regular season,
    play-in and playoffs; May-June playoffs.
    """
    m = F.month(col(day))
    empty = F.array().cast("array<string>")
    return (
        F.when(m.between(7, 9), empty)
        .when((m >= 10) | (m <= 3), F.array(F.lit("regular")))
        .when(m == 4, F.array(F.lit("regular"), F.lit("play_in"), F.lit("playoffs")))
        .otherwise(F.array(F.lit("playoffs")))
    )


def is_pending(pts_home: str | Column = "PTS_home") -> Column:
    """Pending games carry 0 points; a null score counts as played."""
    return col(pts_home).eqNullSafe(F.lit(0))


def classify(prob: str | Column, threshold: float = 0.5, strict: bool = False) -> Column:
    """Predicted class of a home-win probability: ``p >= t`` (or ``p > t``)."""
    p = col(prob)
    return (p > F.lit(threshold) if strict else p >= F.lit(threshold)).cast("int")


def matchup_label(visitor_name: str | Column, home_name: str | Column) -> Column:
    """``"<visitor> @ <home>"``; null when either name is unknown."""
    return F.concat(col(visitor_name), F.lit(" @ "), col(home_name))


def visitor_win(home_wins: str | Column) -> Column:
    """The visitor's result: 1 when the home side lost, null when unknown."""
    h = col(home_wins)
    return F.when(h == 0, 1).when(h.isNotNull(), 0)


def nan_to_null(c: str | Column) -> Column:
    """Spark compares NaN as larger than every number; treat it as missing."""
    x = col(c)
    return F.when(~F.isnan(x), x)
