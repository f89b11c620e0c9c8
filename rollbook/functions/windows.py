"""Unordered window aggregates over a key, such as "per student".

They attach a group total to every row without collapsing the rows, for
places where the rows themselves must be kept (the base day rows keep their
multiplicity while gaining their own per-state counts).
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from rollbook.functions.rates import rounded_percent


def _over(keys: list[str]):
    return Window.partitionBy(*keys)


def window_row_count(keys: list[str]) -> Column:
    """Rows of the row's group."""
    return F.count(F.lit(1)).over(_over(keys))


def window_non_null_count(column: str, keys: list[str]) -> Column:
    """Non-NULL values of ``column`` in the row's group."""
    return F.count(F.col(column)).over(_over(keys))


def window_conditional_count(predicate: Column, keys: list[str]) -> Column:
    """Rows of the row's group where ``predicate`` is TRUE."""
    return F.count_if(predicate).over(_over(keys))


def window_share(predicate: Column, keys: list[str]) -> Column:
    """Rounded percentage of the row's group where ``predicate`` is TRUE."""
    return rounded_percent(window_conditional_count(predicate, keys), window_row_count(keys))
