"""Numeric column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# leading point), optional exponent. Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same, with surrounding white space allowed (the cast ignores it).
PADDED_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

INF = float("inf")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c) -> Column:
    """NaN becomes NULL; every other value passes."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c) -> Column:
    """Infinite values (and NaN) become NULL."""
    c = null_nan(c)
    return F.when(F.abs(c) == F.lit(INF), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num, den) -> Column:
    """num / den; NULL when either is missing, the divisor is 0 or the result is infinite."""
    return finite_or_null(F.try_divide(null_nan(num), null_nan(den)))


def parse_number(text) -> Column:
    """Text to double when it is a plain decimal number after trimming, else NULL."""
    t = col_of(text)
    return F.when(t.rlike(PADDED_NUMBER_PATTERN), F.trim(t).try_cast("double"))


def is_missing(c) -> Column:
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def fixed(c, decimals: int) -> Column:
    """Fixed-point text of a double, without digit grouping.

    The value is rounded half to even on its exact binary value, like Python's
    format specification.
    """
    return F.regexp_replace(F.format_number(col_of(c), decimals), ",", "")


def zero_if_missing(c) -> Column:
    return F.coalesce(null_nan(c), F.lit(0.0))


def clip(c, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (least/greatest would not keep it)."""
    c = col_of(c)
    out = c
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    return out
