"""Typing of the text fields the extracts deliver.

A value is well-formed after trimming ASCII white space at both ends when it
matches its pattern and fits the target type:

* integer: an optional ``-`` and ASCII digits, within the 32-bit range;
* money or discount: ASCII digits with an optional ``.`` and digits, exactly
  representable in the target decimal (no rounding, no overflow);
* date: exactly ``yyyy-MM-dd`` naming a real calendar date in years 1-9999.

Anything else, including empty text and nulls, is malformed and types to
null. All checks are built-in expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

INTEGER_PATTERN = r"^-?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c) -> Column:
    """Remove ASCII white space at both ends; other characters stay."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def decimal_pattern(precision: int, scale: int) -> str:
    """Digits with an optional fraction that fit ``decimal(precision, scale)``.

    Leading zeros of the integer part and trailing zeros of the fraction do
    not count against the type, so ``0.10`` fits ``decimal(5,4)`` and
    ``12.34567`` does not fit ``decimal(14,4)``.
    """
    whole = precision - scale
    return rf"^0*[0-9]{{1,{whole}}}(\.[0-9]{{0,{scale}}}0*)?$"


def parse_int(c) -> Column:
    """Well-formed integer, or null."""
    t = ascii_trim(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Well-formed non-negative decimal that fits the type, or null."""
    t = ascii_trim(c)
    ok = t.rlike(r"^[0-9]+(\.[0-9]+)?$") & t.rlike(decimal_pattern(precision, scale))
    return F.when(ok, t.try_cast(f"decimal({precision},{scale})"))


def parse_date(c) -> Column:
    """Well-formed ``yyyy-MM-dd`` calendar date, or null."""
    t = ascii_trim(c)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    return F.when(t.rlike(DATE_PATTERN) & (F.year(parsed) >= 1), parsed)


def parse_money(c) -> Column:
    """Price or cost: ``decimal(14,4)``."""
    return parse_decimal(c, 14, 4)


def parse_discount(c) -> Column:
    """Discount fraction: ``decimal(5,4)``."""
    return parse_decimal(c, 5, 4)
