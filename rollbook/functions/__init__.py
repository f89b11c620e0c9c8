"""Column expressions shared by the attendance operators."""

from rollbook.functions.classes import (
    DAY_CLASSES,
    PERIOD_CLASSES,
    RATE_CLASSES,
    attendance_classes,
)
from rollbook.functions.dates import (
    academic_year,
    academic_year_of,
    academic_year_start,
    as_of_date,
    date_literal,
    lenient_date,
)
from rollbook.functions.presence import STATE_FEEDS, StateFeed, state_presence
from rollbook.functions.rates import conditional_value, rounded_percent

__all__ = [
    "DAY_CLASSES",
    "PERIOD_CLASSES",
    "RATE_CLASSES",
    "STATE_FEEDS",
    "StateFeed",
    "academic_year",
    "academic_year_of",
    "academic_year_start",
    "as_of_date",
    "attendance_classes",
    "conditional_value",
    "date_literal",
    "lenient_date",
    "rounded_percent",
    "state_presence",
]
