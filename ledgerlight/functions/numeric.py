"""Numeric expression helpers.

Rounding follows the printed decimal of the exact binary value (the rule of
C's ``printf`` and Python's ``round``): 2.675 at 2 decimals is 2.67 and 6.25 at
1 decimal is 6.2.  Spark's ``round`` rounds half-up on the decimal expansion and
``bround`` half-even on it; neither matches, while ``format_number`` with a
``0.00`` pattern does, so every rounded figure goes through :func:`round_dp`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_dp(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals of its exact binary value.

    Infinity and NaN become null (``try_cast``), and ``+ 0.0`` turns a
    negative zero into zero.
    """
    pattern = "0" if digits == 0 else "0." + "0" * digits
    text = F.call_function("format_number", _col(c).cast(DoubleType()), F.lit(pattern))
    return text.try_cast(DoubleType()) + F.lit(0.0)


def percent_text(c: Column | str, digits: int = 1) -> Column:
    """``100 * p`` with ``digits`` decimals and a trailing ``%``, e.g. ``37.5%``."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.concat(F.call_function("format_number", _col(c) * F.lit(100.0), F.lit(pattern)), F.lit("%"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """Division that yields null instead of raising on a zero divisor."""
    return F.try_divide(_col(num), _col(den))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value passes unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cents(c: Column | str) -> Column:
    """A money amount below 1e15 as an exact ``DECIMAL(18,2)``; see :func:`large_amount` for the others."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(1e15)), c).cast(DecimalType(18, 2))


def large_amount(c: Column | str) -> Column:
    """A money amount of 1e15 or more, where a double holds no more than the cents' first digit."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) >= F.lit(1e15)), c)


def money_sum(c: Column | str) -> Column:
    """Sum of money as a double: exact to the cent in any order of addition, but for amounts too large to hold cents."""
    exact, large = F.sum(cents(c)).cast(DoubleType()), F.sum(large_amount(c))
    return F.coalesce(exact + large, exact, large)
