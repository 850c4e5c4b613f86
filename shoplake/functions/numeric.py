"""Exact money and ratio arithmetic.

Money is summed as ``decimal(18,2)`` so totals are exact and independent of
summation order, and converted to double only at the end. Rounded ratios are
computed in integers (half away from zero), which gives the same digits in
every engine; a float ratio rounded with ``round`` can differ in the last place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative exact integers, without a rounded quotient."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def cents_sql(money: str) -> str:
    """SQL for the exact integer number of cents of a two-place decimal expression."""
    return f"CAST(({money}) * 100 AS DECIMAL(38,0))"


def ratio_sql(num: str, den: str, places: int) -> str:
    """SQL expression of :func:`round_ratio` over SQL operands (one expression, one JVM call)."""
    n = f"CAST(({num}) AS DECIMAL(38,0))"
    d = f"CAST(({den}) AS DECIMAL(38,0))"
    scale = 10**places
    top = f"CAST(abs({n}) * {2 * scale} + abs({d}) AS DECIMAL(38,0))"
    bottom = f"CAST(abs({d}) * 2 AS DECIMAL(38,0))"
    safe = f"(CASE WHEN {bottom} = 0 THEN 1 ELSE {bottom} END)"
    quotient = f"CAST(({top} - pmod({top}, {safe})) / {safe} AS DECIMAL(38,0))"
    mag = f"CAST(CAST({quotient} / {scale} AS DECIMAL(38,{places})) AS DOUBLE)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN sign({n}) * sign({d}) < 0 AND {mag} != 0 THEN -{mag} ELSE {mag} END)"
    )


def round_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must hold exact integers (counts or cents); they may be
    Columns or SQL expression strings. The result is null when ``den`` is zero
    or null. The rounded magnitude is ``(2·|num|·10^places + |den|) div (2·|den|)``.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(ratio_sql(num, den, places))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = 10**places
    top = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    quotient = _exact_div(top, F.when(bottom == 0, F.lit(1)).otherwise(bottom))
    magnitude = (quotient / F.lit(scale)).cast(f"decimal(38,{places})").cast("double")
    negative = (F.signum(n) * F.signum(d)) < 0
    return (
        F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double"))
        .when(negative & (magnitude != 0), -magnitude)
        .otherwise(magnitude)
    )

