"""Exact money arithmetic.

Money stays decimal end to end: sums of doubles depend on partition order,
decimal sums do not. Ratios are rounded half away from zero on exact decimal
arithmetic, so no intermediate rounding step can flip a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,4)"
SUM_TYPE = "decimal(28,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round4(c) -> Column:
    """Round to 4 places, half away from zero, as a line measure."""
    return F.round(_col(c), 4).try_cast(MEASURE_TYPE)


def rounded_ratio(numerator, denominator, multiplier: int = 100, scale: int = 2,
                  result_type: str = "decimal(12,2)") -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero.

    Null when the denominator is zero or null. With ``k = multiplier *
    10**scale`` the rounded scaled value is the integer quotient
    ``(2*k*|n| + |d|) div (2*|d|)``; the quotient is taken exactly as
    ``(a - a % b) / b`` on decimals, then sign and scale are restored.
    """
    n = _col(numerator).cast("decimal(30,6)")
    d = _col(denominator).cast("decimal(30,6)")
    k = multiplier * (10 ** scale)
    a = F.abs(n) * F.lit(2 * k) + F.abs(d)
    b = F.nullif(F.abs(d) * F.lit(2), F.lit(0))
    quotient = ((a - a % b) / b).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("int")
    return ((quotient * sign) / F.lit(10 ** scale)).cast(result_type)


def rounded_mean(total, count, scale: int = 2, result_type: str = "decimal(12,2)") -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places."""
    return rounded_ratio(total, count, multiplier=1, scale=scale, result_type=result_type)


def pct(numerator, denominator) -> Column:
    """Percentage to 2 places, half away from zero; null on a zero divisor."""
    return rounded_ratio(numerator, denominator, 100, 2, "decimal(12,2)")
