"""Column expressions with the exact semantics the review queries need.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare
# fraction such as ".5".  Exponents, commas and words are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number: optional sign and digits only.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
# Helpfulness is "helpful/total", split at the last slash.
_VOTES_PATTERN = r"(?s)^(.*)/([^/]*)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round5(c: Column | str) -> Column:
    """Round half up to five decimals: floor(x * 100000 + 0.5) / 100000.

    This differs from ``F.round(x, 5)``, which rounds the decimal expansion
    (23/320 gives 0.07188 there and 0.07187 here).
    """
    return (F.floor(_col(c) * 100000 + 0.5) / 100000).cast("double")


def tokens(text: Column | str) -> Column:
    """Split review text into tokens at single spaces.

    An empty text gives one empty token and a text of only spaces gives none;
    otherwise trailing spaces are dropped and every remaining space separates,
    so leading or doubled spaces yield empty tokens.  Only U+0020 separates:
    tabs, non-breaking spaces, case, punctuation and markup are kept.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _vote_part(c: Column | str, idx: int) -> Column:
    return F.regexp_extract(_col(c), _VOTES_PATTERN, idx)


def helpfulness_parses(c: Column | str) -> Column:
    """True when ``helpful/total`` splits at its last '/' into two decimal numbers.

    Null for a null value, so filters drop null helpfulness too.
    """
    col = _col(c)
    return (
        col.contains("/")
        & _vote_part(col, 1).rlike(DECIMAL_PATTERN)
        & _vote_part(col, 2).rlike(DECIMAL_PATTERN)
    )


def helpful_votes(c: Column | str) -> Column:
    """The helpful half of a parsing helpfulness value, as a double (else null)."""
    return F.when(helpfulness_parses(c), _vote_part(c, 1).try_cast("double"))


def total_votes(c: Column | str) -> Column:
    """The total half of a parsing helpfulness value, as a double (else null)."""
    return F.when(helpfulness_parses(c), _vote_part(c, 2).try_cast("double"))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounding toward negative infinity (exact on bigint)."""
    col = _col(c)
    exact = (col - F.pmod(col, F.lit(divisor))).cast("decimal(20,0)")
    return (exact / F.lit(divisor).cast("decimal(20,0)")).cast("bigint")


def epoch_day(seconds: Column | str) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-seconds value."""
    return floor_div(seconds, 86400)
