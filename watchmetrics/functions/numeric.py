"""Exact decimal rounding of doubles and rate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1: splits a double into two halves whose
# products with a short constant are exact.
_SPLITTER = 134217729.0


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even.

    ``x * 10**digits`` is rounded by the hardware, which can move a value across a
    half-way point. The rounding error of that product is recovered exactly
    (Dekker's two-product; the scale has few significant bits), and it decides
    the direction whenever the rounded product lands exactly on a half. The
    quotient by the scale is then the double nearest the decimal result.
    """
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), fl + 1.0)
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(rounded / F.lit(scale))


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is zero or null."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def percent_text(rate: Column) -> Column:
    """A rate as percentage text with at most one decimal: 0.6667 -> '66.7%'.

    ``rate * 1000`` is rounded to an integer with ties to even, so the text is built
    from integer digits and never shows binary noise. A whole number prints
    without decimals ('100%'); null stays null.
    """
    n = F.rint(rate * F.lit(1000.0)).cast("long")
    whole = F.floor(n / 10).cast("long")
    tenth = n - whole * 10
    text = F.when(tenth == 0, whole.cast("string")).otherwise(
        F.concat(whole.cast("string"), F.lit("."), tenth.cast("string"))
    )
    return F.when(rate.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("%")))
