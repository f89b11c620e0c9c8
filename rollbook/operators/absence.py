"""Reports on absences and attended days, and the audit of a finished backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import academic_year
from rollbook.functions.presence import attended_share
from rollbook.operators.calendar import WEEKEND, school_days, school_year_dates, skip_days
from rollbook.operators.joins import checked_broadcast, left_join_nonnull


def absence_streaks(history: DataFrame) -> DataFrame:
    """Every unbroken run of absent days of a student within an academic year.

    A day counts as absent if no stored row of it, at any school, says present.
    Days without a known presence neither break nor lengthen a run.
    """
    known = history.where(F.col("student_id").isNotNull() & F.col("is_present").isNotNull())
    days = known.groupBy("student_id", "school_date").agg(F.bool_or("is_present").alias("present"))
    student = Window.partitionBy("student_id")
    numbered = days.select(
        "student_id", "school_date", "present",
        academic_year("school_date").alias("academic_year"),
        F.sum(F.col("present").cast("int")).over(student.orderBy("school_date")).alias("days_present_before"),
        F.max("school_date").over(student).alias("last_known"))
    streaks = numbered.where(~F.col("present")).groupBy("student_id", "academic_year", "days_present_before").agg(
        F.min("school_date").alias("first_date"), F.max("school_date").alias("last_date"),
        F.count("*").alias("n_days"), F.max("last_known").alias("last_known"))
    return streaks.select("student_id", "academic_year", "first_date", "last_date", "n_days",
                          (F.col("last_date") == F.col("last_known")).alias("is_ongoing"))


def enrolled_school_days(roster: DataFrame, calendar: DataFrame, states: list[str]) -> DataFrame:
    """Roster rows of known students in the given states on days their school was in session."""
    opened = school_days(calendar).withColumnRenamed("calendar_date", "school_date")
    enrolled = roster.where(F.col("state").isin(states) & F.col("student_id").isNotNull())
    return enrolled.join(checked_broadcast(opened), ["site_id", "school_date"], "left_semi")


def average_daily_attendance(roster: DataFrame, calendar: DataFrame, feed_rows: DataFrame, states: list[str]) -> DataFrame:
    """Attended days per school day, by school and month, with a row for each whole state (site_id NULL).

    An enrolled day counts with its greatest attended share in the state's feed,
    or 0 without one. A state's average is the sum of its schools' averages.
    """
    day = ["state", "student_id", "site_id", "school_date"]
    shares = feed_rows.groupBy("state", "sis_student_id", "school_date").agg(
        F.max(attended_share("state", "value")).alias("share"))
    enrolled = enrolled_school_days(roster, calendar, states).select(*day, "sis_student_id").distinct()
    days = left_join_nonnull(enrolled, shares, ["state", "sis_student_id", "school_date"]).groupBy(*day).agg(
        F.max("share").alias("share"))
    dates = days.groupBy("state", "site_id", "school_date").agg(
        F.count("*").alias("enrolled"), F.count_if(F.col("share").isNull()).alias("unknown"),
        F.sum(F.coalesce("share", F.lit(0.0))).alias("attended"))
    month = F.trunc("school_date", "month").alias("month")
    sums = [F.count_distinct("school_date").alias("n_school_days"), F.sum("enrolled").alias("n_enrolled_days"),
            F.sum("unknown").alias("n_without_value"), F.sum("attended").alias("days_attended")]
    schools = dates.groupBy("state", "site_id", month).agg(*sums).withColumn(
        "average_daily_attendance", F.col("days_attended") / F.col("n_school_days"))
    averages = schools.groupBy("state", "month").agg(F.sum("average_daily_attendance").alias("average_daily_attendance"))
    whole = dates.groupBy("state", month).agg(*sums).join(averages, ["state", "month"])
    return schools.unionByName(whole.withColumn("site_id", F.lit(None).cast("long")))


def feed_period_contradictions(roster: DataFrame, periods: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Student-days that the state feed calls present and all class periods absent, or the reverse.

    Days on which the feed disagrees with itself are left out.
    """
    def agreed(rows: DataFrame, keys: list[str], every: str, some: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.bool_and(every).alias("every"), F.bool_or(some).alias("some"))

    fed = agreed(feed_rows.where(F.col("is_present").isNotNull()), ["state", "sis_student_id", "school_date"],
                 "is_present", "is_present")
    links = roster.where(F.col("student_id").isNotNull()).select(
        "state", "student_id", "sis_student_id", "school_date").distinct()
    fed = agreed(links.join(fed, ["state", "sis_student_id", "school_date"]),
                 ["state", "student_id", "school_date"], "every", "some")
    fed = fed.where(F.col("every") == F.col("some")).select(
        "state", "student_id", "school_date", F.col("every").alias("feed_present"))
    taken = periods.where(F.col("student_id").isNotNull() & F.col("is_present").isNotNull())
    taken = taken.groupBy("student_id", "school_date").agg(
        F.count("*").alias("n_periods"), F.bool_and("is_present").alias("all_present"),
        F.bool_or("is_present").alias("any_present")).where(F.col("all_present") == F.col("any_present"))
    return fed.join(taken, ["student_id", "school_date"]).where(F.col("feed_present") != F.col("all_present")).select(
        "state", "student_id", "school_date", "feed_present", "n_periods")


def backfill_audit(written: DataFrame, roster: DataFrame, calendar: DataFrame, terms: DataFrame,
                   start: dt.date, end: dt.date, states: list[str]) -> DataFrame:
    """Rows that a backfill wrote for each date and state, beside the students enrolled.

    Stored rows name no state, so each takes that of its school on the roster.
    """
    grid = roster.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    in_term = school_year_dates(grid, terms).select("run_date", F.lit(True).alias("in_term"))
    working = skip_days(grid, WEEKEND).select("run_date", F.lit(True).alias("working"))
    outcome = F.when(F.col("in_term").isNull(), "outside_term").when(F.col("working").isNull(), "weekend").otherwise("loaded")
    grid = grid.join(in_term, "run_date", "left").join(working, "run_date", "left").select(
        "run_date", F.explode(F.array(*map(F.lit, states))).alias("state"), outcome.alias("outcome"))
    enrolled = enrolled_school_days(roster, calendar, states).groupBy(F.col("school_date").alias("run_date"), "state").agg(
        F.count_distinct("student_id").alias("n_enrolled"))
    homes = roster.where(F.col("state").isin(states)).groupBy("site_id", "state").count().groupBy("site_id").agg(
        F.max_by("state", F.struct("count", "state")).alias("state"))
    counts = written.join(checked_broadcast(homes), "site_id").groupBy(F.col("school_date").alias("run_date"), "state").agg(
        F.count("*").alias("n_rows"), F.count_distinct("student_id").alias("n_students"),
        F.count_if(F.col("is_present").isNull()).alias("n_unknown"))
    return grid.join(enrolled, ["run_date", "state"], "left").join(counts, ["run_date", "state"], "left").na.fill(
        0, ["n_enrolled", "n_rows", "n_students", "n_unknown"])


def absence_surges(history: DataFrame, earlier_dates: int = 20, deviations: int = 3) -> DataFrame:
    """Dates on which more students of a school were absent than chance explains.

    The usual share of absent students is taken over the school's latest earlier
    dates; schools with fewer of those have no surges yet. The deviation is
    compared in whole numbers, multiplied by the students counted on the earlier dates.
    """
    known = history.where("student_id IS NOT NULL AND site_id IS NOT NULL AND is_present IS NOT NULL")
    students = known.groupBy("site_id", "school_date", "student_id").agg(F.bool_or("is_present").alias("present"))
    days = students.groupBy("site_id", "school_date").agg(
        F.count("*").alias("n_students"), F.count_if(~F.col("present")).alias("n_absent"))
    earlier = Window.partitionBy("site_id").orderBy("school_date").rowsBetween(-earlier_dates, -1)
    days = days.select("*", F.count("*").over(earlier).alias("dates"), F.sum("n_students").over(earlier).alias("seen"),
                       F.sum("n_absent").over(earlier).alias("missed")).where(F.col("dates") == earlier_dates)
    wide = {name: F.col(name).cast("decimal(18, 0)") for name in ("n_students", "n_absent", "seen", "missed")}
    above = (wide["n_absent"] * wide["seen"] - wide["n_students"] * wide["missed"]).cast("decimal(19, 0)")
    variance = (wide["missed"] * (wide["seen"] - wide["missed"])).cast("decimal(19, 0)") * wide["n_students"]
    return days.where((above > 0) & (above * above > deviations**2 * variance)).select(
        "site_id", "school_date", "n_students", "n_absent",
        (F.col("n_students") * (F.col("missed") / F.col("seen"))).alias("expected_absent"))
