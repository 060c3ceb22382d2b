"""Column expressions shared by every job.

Each function returns a native Spark Column, so the work stays inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Win tokens: the upper-cased, untrimmed text of `win` is a win only when it
# is exactly one of these.
WIN_TOKENS = ("Y", "W", "1", "TRUE")

# Starter defaults: ERA with no usable history, WHIP with no usable history,
# and the WHIP given to runners allowed over zero recorded outs.
DEFAULT_ERA = 4.5
DEFAULT_WHIP = 1.35
WHIP_NO_OUTS = 4.5

# Exponent and stabilizer of the Pythagorean win expectation.
PYTH_EXPONENT = 1.83
PYTH_EPSILON = 1e-9

# Placeholder id of an unidentified pitcher.
UNKNOWN_PITCHER = "zzunk000"

# Date layouts accepted in the logs.
COMPACT_DATE = r"^[0-9]{8}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_WHITE_SPACE = " \t\n\x0b\f\r"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space, tabs included (``F.trim`` keeps tabs)."""
    return F.btrim(col(c), F.lit(_WHITE_SPACE))


def game_id(c: str | Column = "gid") -> Column:
    return strip_space(F.col(c).cast("string") if isinstance(c, str) else c)


def side_flag(c: str | Column = "vishome") -> Column:
    """Normalized side: lower-cased and stripped; 'h', 'v' or anything else."""
    return F.lower(strip_space(c))


def win_target(c: str | Column = "win") -> Column:
    """1 when the upper-cased, untrimmed win text is a win token, else 0."""
    return F.when(F.upper(col(c)).isin(*WIN_TOKENS), F.lit(1)).otherwise(F.lit(0))


def _compact_day(c: Column) -> Column:
    return F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)).try_cast("date")


def is_compact_date(c: str | Column) -> Column:
    return col(c).rlike(COMPACT_DATE) & _compact_day(col(c)).isNotNull()


def is_iso_date(c: str | Column) -> Column:
    return col(c).rlike(ISO_DATE) & col(c).try_cast("date").isNotNull()


def game_date(c: str | Column = "date") -> Column:
    """The date text read as yyyyMMdd or yyyy-MM-dd; NULL when neither fits.

    Once the layout is known, a cast reads a day quicker than a date pattern does.
    """
    c = col(c)
    return F.when(c.rlike(COMPACT_DATE), _compact_day(c)).when(c.rlike(ISO_DATE), c.try_cast("date"))


def strict_game_date(c: str | Column = "date") -> Column:
    """Like :func:`game_date`, but a non-NULL text in neither layout raises."""
    parsed = game_date(c)
    return F.when(
        col(c).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable game date: "), col(c))),
    ).otherwise(parsed)


def season_of_file(c: str | Column = "source_file") -> Column:
    """Four-digit year at the start of the file name (after the last '/')."""
    return F.regexp_extract(col(c), r"([0-9]{4})[^/]*$", 1).cast("int")


def circuit_of_file(c: str | Column = "source_file") -> Column:
    """Folder part of a delivered file name: the circuit code."""
    return F.substring_index(col(c), "/", 1)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def starter_era(er: Column, outs: Column, has_history: Column) -> Column:
    """Earned runs per nine innings over a pitcher's earlier starts."""
    return (
        F.when(~has_history | er.isNull() | outs.isNull() | (outs == 0), F.lit(DEFAULT_ERA))
        .otherwise(F.lit(27.0) * er / outs)
    )


def starter_whip(hits: Column, walks: Column, outs: Column, has_history: Column) -> Column:
    """Walks plus hits per inning over a pitcher's earlier starts.

    Runners allowed over zero recorded outs give 4.5, not infinity.
    """
    wh = hits + walks
    return (
        F.when(~has_history | hits.isNull() | walks.isNull() | outs.isNull(), F.lit(DEFAULT_WHIP))
        .when((outs == 0) & (wh == 0), F.lit(DEFAULT_WHIP))
        .when(outs == 0, F.lit(WHIP_NO_OUTS))
        .otherwise(F.lit(3.0) * wh / outs)
    )


def pythagorean(rs: str | Column, ra: str | Column, exponent: float = PYTH_EXPONENT,
                epsilon: float = PYTH_EPSILON) -> Column:
    """rs^e / (rs^e + ra^e + epsilon): 0 when both are 0."""
    a = F.pow(col(rs), F.lit(exponent))
    b = F.pow(col(ra), F.lit(exponent))
    return a / (a + b + F.lit(epsilon))


def pythagorean_guarded(rs: str | Column, ra: str | Column, exponent: float = PYTH_EXPONENT) -> Column:
    """rs^e / (rs^e + ra^e), or 0.5 unless that denominator is positive and finite."""
    a = F.pow(col(rs), F.lit(exponent))
    b = F.pow(col(ra), F.lit(exponent))
    d = a + b
    ok = d.isNotNull() & ~F.isnan(d) & (d > 0) & (d < F.lit(float("inf")))
    return F.when(ok, a / d).otherwise(F.lit(0.5))


def finite_or_zero(c: str | Column) -> Column:
    """NULL, NaN and infinities become 0."""
    c = col(c)
    bad = c.isNull() | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def win_rate(wins: Column, games: Column) -> Column:
    return F.when(games > 0, wins / games).otherwise(F.lit(0.5))


def uniform_draw(*parts: Column) -> Column:
    """A uniform number in [0, 1) derived from the md5 of the joined key parts.

    The same key always gives the same draw, on any partitioning and in any
    engine with md5, so simulated outcomes are reproducible from a seed.
    """
    key = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
