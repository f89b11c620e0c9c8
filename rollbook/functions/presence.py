"""State attendance feeds and the rule each state uses for day presence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook import schemas


@dataclass(frozen=True)
class StateFeed:
    """One state's attendance extract: its table, value column and presence rule."""

    state: str
    table: str
    value_column: str
    schema: T.StructType
    rule: Callable[[Column], Column]
    full_day: float


# California reports the percent of the day attended: present when above 0.
# Washington reports the fraction of the day: present from a half day on.
STATE_FEEDS = {
    "CA": StateFeed("CA", "sis_ca_attendance", "_pctdayposattpct",
                    schemas.SIS_CA_ATTENDANCE, lambda v: v > 0, 100.0),
    "WA": StateFeed("WA", "sis_wa_attendance", "_attendancevalue",
                    schemas.SIS_WA_ATTENDANCE, lambda v: v >= 0.5, 1.0),
}


def state_presence(state: Column | str = "state", value: Column | str = "value",
                   feeds: dict[str, StateFeed] | None = None) -> Column:
    """Day presence from a feed value under its state's rule; NULL stays NULL.

    States without a rule get NULL.
    """
    s = F.col(state) if isinstance(state, str) else state
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for code, feed in (feeds or STATE_FEEDS).items():
        expr = (F.when(s == code, feed.rule(v)) if expr is None
                else expr.when(s == code, feed.rule(v)))
    return expr


def attended_share(state: str = "state", value: str = "value") -> Column:
    """Attended share of the day, from 0 to 1, that a feed value of a state stands for."""
    full_days = [F.when(F.col(state) == code, feed.full_day) for code, feed in STATE_FEEDS.items()]
    return F.col(value) / F.coalesce(*full_days)
