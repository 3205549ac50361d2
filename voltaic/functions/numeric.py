"""Rounding and ratio helpers.

Reports round half away from zero on the double ``x * 10^n``. Spark's
``round`` on a double rounds the shortest decimal form of its argument half
up, which is exactly that rule once the scaling is done in double arithmetic;
rounding ``x`` directly to ``n`` places would round a different number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` places; NULL, NaN and infinity pass through.

    A negative zero result is returned as 0.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    r = F.round(c * F.lit(scale), 0) / F.lit(scale)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)


def is_finite(c: Column) -> Column:
    """Whether ``c`` is a number other than NaN and the infinities; false for NULL."""
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def sql_round(expr: str, digits: int) -> str:
    """SQL text rounding ``expr`` half away from zero on the double ``expr * 10^digits``.

    Used by the expected-result SQL of the tests; the ``+ 0.0`` turns a negative
    zero into zero.
    """
    return f"(round(({expr}) * 1e{digits}) / 1e{digits} + 0.0)"
