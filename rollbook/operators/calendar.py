"""School-calendar operators: sessions, academic years, school-day distances,
trailing-window cutoffs and run-date eligibility.

The calendar has one row per site and date, so everything here is bounded by
the number of schools times the number of days, not by the number of students.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import academic_year
from rollbook.operators.dates import RunDates

TRAILING_SCHOOL_DAYS = 5
WEEKEND = (6, 7)  # ISO weekdays: Saturday and Sunday


def schools_in_session(calendar: DataFrame, dates: RunDates) -> DataFrame:
    """Distinct (site_id, school_date, expeditions flags) of sites in session.

    A NULL ``is_school_day`` means not in session; differing copies of a
    site-date give one row per distinct flag pair.
    """
    open_rows = dates.restrict(calendar, "calendar_date").where(F.col("is_school_day"))
    return (open_rows
            .select("site_id", F.col("calendar_date").alias("school_date"),
                    "is_ms_expeditions", "is_hs_expeditions")
            .distinct())


def open_sites(calendar: DataFrame, dates: RunDates) -> DataFrame:
    """Distinct (site_id, school_date) pairs with school in session."""
    return (dates.restrict(calendar, "calendar_date").where(F.col("is_school_day"))
            .select("site_id", F.col("calendar_date").alias("school_date"))
            .distinct())


def academic_year_of_dates(calendar: DataFrame) -> DataFrame:
    """Academic-year label of every distinct calendar date."""
    return (calendar.select("calendar_date").distinct()
            .select("calendar_date", academic_year("calendar_date").alias("academic_year")))


def school_days(calendar: DataFrame) -> DataFrame:
    """Distinct (site_id, calendar_date) on which the site is in session."""
    return (calendar.where(F.col("is_school_day"))
            .select("site_id", "calendar_date").distinct())


def trailing_cutoffs(calendar: DataFrame, run_date: dt.date,
                     n: int = TRAILING_SCHOOL_DAYS) -> DataFrame:
    """Each site's first date of the ``n``-school-day window ending on ``run_date``.

    One row per distinct site in the calendar; ``cutoff_date`` is the n-th
    latest school day on or before the run date, NULL when the site has fewer.
    The row-number filter lets Spark keep only the top n dates per site before
    the shuffle.
    """
    days = school_days(calendar.where(F.col("calendar_date") <= F.lit(run_date)))
    w = Window.partitionBy("site_id").orderBy(F.col("calendar_date").desc())
    latest = (days.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= n)
              .groupBy("site_id")
              .agg(F.when(F.count(F.lit(1)) == n, F.min("calendar_date")).alias("cutoff_date")))
    sites = calendar.select("site_id").distinct()
    return sites.join(latest, "site_id", "left")


def school_day_distance(calendar: DataFrame, run_date: dt.date) -> DataFrame:
    """School days of each site in (calendar_date, run_date], for calendar dates up to the run date.

    With c(x) the running count of a site's school days up to x, the distance
    is c(run_date) - c(calendar_date). The running count is a window over one
    site's distinct dates, whose number is bounded by the calendar span.
    """
    upto = calendar.where(F.col("calendar_date") <= F.lit(run_date))
    per_date = (upto.groupBy("site_id", "calendar_date")
                .agg(F.max(F.coalesce(F.col("is_school_day"), F.lit(False)).cast("int"))
                     .alias("is_day")))
    running = Window.partitionBy("site_id").orderBy("calendar_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("site_id")
    counted = per_date.withColumn("c", F.sum("is_day").over(running))
    return counted.select(
        "site_id", "calendar_date",
        (F.sum("is_day").over(whole) - F.col("c")).cast("long").alias("school_days_between"))


def in_trailing_window(school_date: str = "school_date",
                       cutoff: str = "cutoff_date") -> F.Column:
    """TRUE when a row lies on or after its site's cutoff, or its site has none."""
    return F.col(cutoff).isNull() | (F.col(school_date) >= F.col(cutoff))


def eligible_run_dates(calendar: DataFrame, terms: DataFrame,
                       skip_weekdays: tuple[int, ...] = WEEKEND) -> DataFrame:
    """Distinct calendar dates inside a school-year span and not on a skipped weekday.

    ``terms`` has one row per academic year, so the range semi join runs
    against a table bounded by the number of years.
    """
    candidates = calendar.select(F.col("calendar_date").alias("run_date")).distinct()
    return skip_days(school_year_dates(candidates, terms), skip_weekdays)


def school_year_dates(dates: DataFrame, terms: DataFrame, column: str = "run_date") -> DataFrame:
    """Dates within some term's inclusive [start_date, end_date]."""
    spans = F.broadcast(terms.select("start_date", "end_date"))
    cond = (F.col(column) >= spans["start_date"]) & (F.col(column) <= spans["end_date"])
    return dates.join(spans, cond, "left_semi")


def skip_days(dates: DataFrame, skip_weekdays: tuple[int, ...] = WEEKEND,
              column: str = "run_date") -> DataFrame:
    """Drop dates whose ISO weekday (Monday 1 ... Sunday 7) is skipped."""
    iso_weekday = F.weekday(F.col(column)) + 1
    return dates.where(~iso_weekday.isin(list(skip_weekdays)))


def missing_period_data(calendar: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct (site_id, school_date) school days with no class-period row loaded.

    Periods are first reduced to their distinct site-dates (combined before the
    shuffle), so the anti join works on a calendar-sized table.
    """
    loaded = periods.select("site_id", "school_date").distinct()
    days = school_days(calendar).select("site_id", F.col("calendar_date").alias("school_date"))
    return days.join(loaded, ["site_id", "school_date"], "left_anti")


def calendar_anomalies(calendar: DataFrame) -> DataFrame:
    """Site-dates between a site's first and last calendar date listed zero or several times."""
    counts = calendar.groupBy("site_id", "calendar_date").agg(F.count(F.lit(1)).alias("n_rows"))
    spans = (calendar.groupBy("site_id")
             .agg(F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")))
    spine = spans.select(
        "site_id",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    joined = spine.join(counts, ["site_id", "calendar_date"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return joined.select("site_id", "calendar_date", n.alias("n_rows")).where(n != 1)


class RunCalendar:
    """Calendar-derived tables of a run, broadcast behind one size check.

    Sessions, open sites and trailing cutoffs are all derived from the
    calendar rows up to the last run date, so none has more rows than those.
    That row count is checked once (a bounded count); when it is within
    ``max_rows`` every derived table is marked for broadcast, otherwise they
    are left to shuffled joins.
    """

    def __init__(self, calendar: DataFrame, dates: RunDates, run_date: dt.date | None = None,
                 max_rows: int = 2_000_000):
        self.calendar = calendar
        self.dates = dates
        self.run_date = run_date
        upto = calendar.where(F.col("calendar_date") <= F.lit(dates.end))
        self.small = upto.limit(max_rows + 1).count() <= max_rows

    def _mark(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def sessions(self) -> DataFrame:
        """In-session calendar rows of the run dates (copies kept): site, date, flags."""
        rows = self.dates.restrict(self.calendar, "calendar_date").where(F.col("is_school_day"))
        return self._mark(rows.select(
            "site_id", F.col("calendar_date").alias("school_date"),
            "is_ms_expeditions", "is_hs_expeditions"))

    def open_sites(self) -> DataFrame:
        """Distinct (site_id, school_date) in session on the run dates."""
        return self._mark(open_sites(self.calendar, self.dates))

    def cutoffs(self) -> DataFrame:
        """Trailing-window cutoff of every site for the single run date."""
        if self.run_date is None:
            raise ValueError("cutoffs need a single run date")
        return self._mark(trailing_cutoffs(self.calendar, self.run_date))

    def mark(self, df: DataFrame) -> DataFrame:
        """Broadcast another table bounded by the calendar, under the same check."""
        return self._mark(df)
