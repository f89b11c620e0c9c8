"""Date expressions: academic years, lenient parsing of feed dates, load dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The academic year rolls over on this month and day and is labelled by the
# calendar year it ends in: 2024-06-30 is in 2024, 2024-07-01 in 2025.
ROLLOVER = (7, 1)

# Text layouts accepted for feed dates. Anything else reads as NULL.
FEED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
_FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def academic_year(date: Column | str, rollover: tuple[int, int] = ROLLOVER) -> Column:
    """Academic-year label of a date column, as a long."""
    d = _col(date)
    month, day = rollover
    after = (F.month(d) > month) | ((F.month(d) == month) & (F.dayofmonth(d) >= day))
    return (F.year(d) + F.when(after, 1).otherwise(0)).cast("long")


def academic_year_of(day: dt.date, rollover: tuple[int, int] = ROLLOVER) -> int:
    """Academic-year label of a Python date."""
    return day.year + (1 if (day.month, day.day) >= rollover else 0)


def academic_year_start(year: int, rollover: tuple[int, int] = ROLLOVER) -> dt.date:
    """First day of an academic year."""
    return dt.date(year - 1, rollover[0], rollover[1])


def lenient_date(text: Column | str, formats: tuple[str, ...] = FEED_DATE_FORMATS) -> Column:
    """Read feed text as a date, or NULL when it is not written in an accepted layout.

    The text must match a layout exactly, with no trimming; an impossible
    calendar date such as 2024-02-30 also gives NULL.
    """
    t = _col(text)
    result = None
    for fmt in formats:
        shape = _FORMAT_SHAPES.get(fmt)
        if "H" in fmt:
            parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        else:
            # Text of this shape casts to the same date, with less work than a formatter takes.
            parsed = t.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(t, fmt)
        if shape is not None:
            parsed = F.when(t.rlike(shape), parsed)
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def date_literal(day: dt.date | str) -> Column:
    """A run date as a typed date literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def as_of_date(as_of: dt.date | str | None = None) -> Column:
    """Load date stamped on written rows: the given date, else yesterday."""
    if as_of is None:
        return F.date_sub(F.current_date(), 1)
    return date_literal(as_of)


def register_sql_functions(spark, rollover: tuple[int, int] = ROLLOVER) -> None:
    """Register ``get_academic_year(date)`` as a session SQL function.

    It is a SQL-bodied function, expanded into the calling query's plan like
    any built-in expression, so SQL users get the same label as the
    DataFrame operators without a Python UDF.
    """
    month, day = rollover
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_academic_year(d DATE)
        RETURNS BIGINT
        RETURN CAST(year(d) + CASE WHEN month(d) > {month}
                                     OR (month(d) = {month} AND day(d) >= {day})
                                   THEN 1 ELSE 0 END AS BIGINT)""")
