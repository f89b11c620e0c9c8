"""Run-date selections: one literal date, or a table of many run dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import FEED_DATE_FORMATS
from rollbook.operators.joins import checked_broadcast


class RunDates:
    """The run dates an operator works on.

    A single date restricts inputs with a literal equality, which reaches the
    Parquet scan as a pushed filter. A table of dates restricts them with the
    date bounds (also pushed down) and a semi join to the bounded date table.
    """

    def __init__(self, day: dt.date | None = None, frame: DataFrame | None = None,
                 start: dt.date | None = None, end: dt.date | None = None):
        if (day is None) == (frame is None):
            raise ValueError("give either one date or a table of dates")
        self.day = day
        self.frame = frame
        self.start = day if day is not None else start
        self.end = day if day is not None else end

    @classmethod
    def one(cls, day: dt.date | str) -> "RunDates":
        if isinstance(day, str):
            day = dt.date.fromisoformat(day)
        return cls(day=day)

    @classmethod
    def table(cls, frame: DataFrame, start: dt.date, end: dt.date) -> "RunDates":
        """Run dates from a one-column table ``run_date`` lying in [start, end].

        The table is size-checked once here and marked for broadcast when small.
        """
        return cls(frame=checked_broadcast(frame.select("run_date").distinct()),
                   start=start, end=end)

    def restrict_text(self, df: DataFrame, column: str) -> DataFrame:
        """Rows whose date text could name a run date, as a filter Parquet can push down.

        While every accepted feed layout starts with the ISO date, the text of a
        matching row starts with a run date's ISO text: a prefix test for one
        date, a string range for many. This only narrows the rows; parsing
        still decides. With any other layout all rows are kept.
        """
        if not all(layout.startswith("yyyy-MM-dd") for layout in FEED_DATE_FORMATS):
            return df
        c = F.col(column)
        if self.day is not None:
            return df.where(c.startswith(self.day.isoformat()))
        after_end = (self.end + dt.timedelta(days=1)).isoformat()
        return df.where((c >= F.lit(self.start.isoformat())) & (c < F.lit(after_end)))

    def restrict(self, df: DataFrame, column: str | Column) -> DataFrame:
        """Rows of ``df`` whose date column is one of the run dates."""
        c = F.col(column) if isinstance(column, str) else column
        if self.day is not None:
            return df.where(c == F.lit(self.day))
        bounded = df.where((c >= F.lit(self.start)) & (c <= F.lit(self.end)))
        return bounded.join(self.frame, c == self.frame["run_date"], "left_semi")


def date_table(spark, dates: list[dt.date]) -> DataFrame:
    """A one-column ``run_date`` table of the given dates, built as a local plan.

    An exploded array of date literals needs no distributed scan, unlike a
    DataFrame made from a Python list.
    """
    literals = [F.lit(d) for d in dates]
    return spark.range(1).select(F.explode(F.array(*literals)).alias("run_date")) if literals \
        else spark.range(0).select(F.lit(None).cast("date").alias("run_date"))
