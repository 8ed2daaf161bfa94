"""Money and ratio expressions.

Amounts arrive as integer cents. They are summed as integers (exact) and
turned into ``decimal(18,2)`` units only at the end; ratios use decimal
half-up rounding and give NULL instead of failing on a zero denominator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(c, scale: int = 2) -> Column:
    """Cents (integer or decimal) to units, rounded half-up to ``scale`` places."""
    units = _col(c).cast("decimal(30,4)") * F.lit(Decimal("0.01"))
    return F.round(units, scale).cast(f"decimal(18,{scale})")


def round_half_up(c, scale: int = 2, precision: int = 18) -> Column:
    """Decimal half-up rounding (``round`` on decimals is half-up)."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def exact_div(numerator, denominator) -> Column:
    """``numerator / denominator`` as a decimal with 16 fractional digits; NULL on 0.

    Inputs are narrowed to ``decimal(22,4)`` first so Spark keeps enough digits
    for a later half-up rounding to be exact (no double rounding near ties).
    """
    n = _col(numerator).cast("decimal(22,4)")
    d = _col(denominator).cast("decimal(22,4)")
    return F.try_divide(n, F.when(d != 0, d))


def percent(numerator, denominator, scale: int = 2, precision: int = 12) -> Column:
    """``numerator x 100 / denominator`` to ``scale`` places; NULL when the denominator is 0 or NULL."""
    return round_half_up(exact_div(_col(numerator) * 100, denominator), scale, precision)


def safe_ratio(numerator, denominator, scale: int = 2, precision: int = 18) -> Column:
    """``numerator / denominator`` to ``scale`` places; NULL when the denominator is 0 or NULL."""
    return round_half_up(exact_div(numerator, denominator), scale, precision)


def zero_if_null(c) -> Column:
    """NULL to 0."""
    return F.coalesce(_col(c), F.lit(0))
