"""Rounded percentages and conditional values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_percent(k: Column | str, n: Column | str) -> Column:
    """100 * k / n rounded half up to one decimal, computed exactly in integers.

    Floating point gets halves wrong (23 of 80 is exactly 28.75, which must
    round to 28.8), so the quotient is formed as floor((2000k + n) / 2n) / 10.
    NULL when n is NULL or zero. Given column names, the expression is built
    as one SQL expression.
    """
    if isinstance(k, str) and isinstance(n, str):
        return F.expr(f"CASE WHEN `{n}` > 0 THEN CAST((2000 * CAST(`{k}` AS BIGINT) + `{n}`) "
                      f"DIV (2 * CAST(`{n}` AS BIGINT)) AS DOUBLE) / 10 END")
    kk, nn = _col(k).cast("long"), _col(n).cast("long")
    num = kk * 2000 + nn
    den = nn * 2
    tenths = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(nn > 0, tenths.cast("double") / 10.0)


def conditional_value(condition: Column, if_true: Column, if_false: Column) -> Column:
    """IF(condition, a, b) where a NULL condition takes the else branch."""
    return F.when(condition, if_true).otherwise(if_false)
