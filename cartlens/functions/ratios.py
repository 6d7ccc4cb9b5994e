"""Exact ratios and rounding as Spark column expressions.

Reports show percentages and means rounded half up from the exact value. Rounding a double
(``round(23 / 40, 2)``) can land on the wrong side of a midpoint, so every rounded ratio here is
computed with integer (or decimal) division: ``(2·k·num + den) div (2·den)`` is
``floor(k·num/den + 1/2)`` exactly, for any non-negative ``num`` and positive ``den``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, digits: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``digits`` decimals, as a double.

    ``num`` may be an integer or decimal column; ``den`` an integer column. NULL when ``den`` is
    0 or NULL, or when ``num`` is NULL.
    """
    num, den = _col(num), _col(den)
    k = scale * 10**digits
    steps = F.call_function("div", F.lit(2 * k) * num + den, F.lit(2) * den)
    return F.when(den != 0, steps.cast("double") / F.lit(float(10**digits)))


def percent(num: Column | str, den: Column | str, digits: int) -> Column:
    """``100 * num / den`` rounded half up to ``digits`` decimals."""
    return rounded_ratio(num, den, digits, scale=100)


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round a double half up (towards +inf at the midpoint) to ``digits`` decimals.

    Used only for means of doubles, where the exact value is not available; a value within a few
    ulps of a midpoint may go either way.
    """
    p = float(10**digits)
    return F.floor(_col(x) * F.lit(p) + F.lit(0.5)) / F.lit(p)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_sum(x: Column | str) -> Column:
    """Sum a double column exactly (as a decimal) so that its mean can be rounded exactly."""
    return F.sum(_col(x).cast("decimal(24,6)"))
