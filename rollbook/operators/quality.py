"""Data-quality reports over the attendance inputs.

Each report is a grouped aggregate or an anti join, so every one combines
partial results before its shuffle and never gathers a group's rows in one
place. Reports describe problems the daily load tolerates silently: repeated
or late period rows, feed rows that disagree or match nobody, mislabelled
academic years, odd state codes, calendar gaps and stored rows that no longer
match their inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.dates import academic_year
from rollbook.operators.calendar import RunCalendar
from rollbook.operators.daily import FED_STATES, daily_base, roster_on_day
from rollbook.operators.dates import RunDates
from rollbook.operators.joins import anti_join_nonnull
from rollbook.sources.tables import AttendanceInputs

KNOWN_STATES = ("CA", "WA", "OR")


def sis_conflicts(typed_feeds: DataFrame) -> DataFrame:
    """Feed student-days whose non-null values take at least two different values."""
    rows = typed_feeds.where(F.col("sis_student_id").isNotNull() & F.col("school_date").isNotNull())
    agg = rows.groupBy("state", "sis_student_id", "school_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("value").alias("n_values"))
    return agg.where(F.col("n_values") >= 2)


def roster_without_sis(roster: DataFrame, calendar: DataFrame, typed_feeds: DataFrame,
                       run_date: dt.date, states: tuple[str, ...] = FED_STATES) -> DataFrame:
    """Enrolled roster rows at open sites on the run date with no feed row that day."""
    dates = RunDates.one(run_date)
    sites = RunCalendar(calendar, dates).open_sites()
    enrolled = (roster_on_day(roster, dates, states)
                .join(sites, ["site_id", "school_date"], "left_semi"))
    fed = dates.restrict(typed_feeds, "school_date").select("state", "sis_student_id")
    return anti_join_nonnull(enrolled, fed, ["state", "sis_student_id"]).select(
        "student_id", "sis_student_id", "site_id", "state")


def sis_orphans(typed_feeds: DataFrame, roster: DataFrame) -> DataFrame:
    """Feed rows whose student id is NULL or belongs to no roster row at all."""
    known = roster.select("sis_student_id").where(F.col("sis_student_id").isNotNull())
    return anti_join_nonnull(typed_feeds, known, ["sis_student_id"]).select(
        "state", "sis_student_id", "raw_date", "value")


def periods_without_roster(periods: DataFrame, roster: DataFrame) -> DataFrame:
    """Per school date, period rows whose student has no roster row that day."""
    enrolled = roster.select("student_id", "school_date")
    orphans = anti_join_nonnull(periods.select("student_id", "school_date"), enrolled,
                                ["student_id", "school_date"])
    return orphans.groupBy("school_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("student_id").alias("n_students"))


def duplicate_period_rows(periods: DataFrame) -> DataFrame:
    """Distinct period rows loaded more than once, with their number of copies."""
    cols = schemas.PERIOD_ATTENDANCE.fieldNames()
    return (periods.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_period_rows(periods: DataFrame) -> DataFrame:
    """Per school date: rows, rows loaded after the day, and the largest delay in days."""
    lag = F.datediff("as_of", "school_date")
    return periods.groupBy("school_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("as_of") > F.col("school_date")).cast("long").alias("n_late"),
        F.coalesce(F.max(F.greatest(lag, F.lit(0))), F.lit(0)).cast("long")
        .alias("max_lag_days"))


def academic_year_mismatches(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source, date and label: rows whose academic-year label is NULL or not their date's year."""
    parts = []
    for name, df in sources.items():
        wrong = df.where(F.col("academic_year").isNull()
                         | (F.col("academic_year") != academic_year("school_date")))
        parts.append(wrong.groupBy("school_date", "academic_year")
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("source"), "school_date", "academic_year",
                             "n_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def roster_state_values(roster: DataFrame, known: tuple[str, ...] = KNOWN_STATES) -> DataFrame:
    """State texts on the roster that are not exactly a known code, NULL included."""
    odd = roster.where(F.col("state").isNull() | ~F.col("state").isin(list(known)))
    return odd.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"))


def cross_state_enrolments(roster: DataFrame, states: tuple[str, str] = ("CA", "WA")) -> DataFrame:
    """Student-days on both states' rosters, with the number of distinct sites that day."""
    first, second = states
    agg = (roster.where(F.col("student_id").isNotNull())
           .groupBy("student_id", "school_date")
           .agg(F.count_if(F.col("state") == first).alias("n_first"),
                F.count_if(F.col("state") == second).alias("n_second"),
                F.countDistinct("site_id").alias("n_sites")))
    return (agg.where((F.col("n_first") > 0) & (F.col("n_second") > 0))
            .select("student_id", "school_date", "n_sites"))


def site_changes(roster: DataFrame) -> DataFrame:
    """Each change of school between a student's consecutive single-school enrolment days.

    Roster rows are first reduced to one row per student and day (combined
    before the shuffle); the ordered comparison then runs over a student's
    days, whose number is bounded by the calendar, not by repeated rows.
    """
    days = (roster.where(F.col("student_id").isNotNull() & F.col("site_id").isNotNull())
            .groupBy("student_id", "school_date")
            .agg(F.countDistinct("site_id").alias("n_sites"), F.min("site_id").alias("site_id"))
            .where(F.col("n_sites") == 1))
    ordered = Window.partitionBy("student_id").orderBy("school_date")
    prev = days.withColumn("from_site_id", F.lag("site_id").over(ordered))
    return (prev.where(F.col("from_site_id").isNotNull()
                       & (F.col("from_site_id") != F.col("site_id")))
            .select("student_id", F.col("school_date").alias("change_date"), "from_site_id",
                    F.col("site_id").alias("to_site_id")))


def history_drift(inputs: AttendanceInputs, day: dt.date) -> DataFrame:
    """Stored and recomputed day tuples of a date that appear on one side only.

    Compares distinct (student_id, site_id, is_present, is_tardy) of the
    stored rows with those of the base rows recomputed from today's inputs;
    NULLs compare equal.
    """
    cols = ["student_id", "site_id", "is_present", "is_tardy"]
    stored = inputs.history.where(F.col("school_date") == F.lit(day)).select(*cols).distinct()
    fresh = daily_base(inputs, RunDates.one(day), as_of=day).select(*cols).distinct()
    only_stored = stored.subtract(fresh).select(F.lit("stored").alias("side"), *cols)
    only_fresh = fresh.subtract(stored).select(F.lit("recomputed").alias("side"), *cols)
    return only_stored.unionByName(only_fresh)

