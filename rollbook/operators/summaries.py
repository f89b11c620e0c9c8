"""Attendance summaries over periods and stored history, per school or student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.classes import PERIOD_CLASSES, RATE_CLASSES, attendance_classes
from rollbook.functions.rates import rounded_percent


def _n(alias: str = "n") -> F.Column:
    return F.count(F.lit(1)).cast("long").alias(alias)


def period_counts_all_days(periods: DataFrame) -> DataFrame:
    """The eight daily period counts for every student and school date at once."""
    preds = attendance_classes()
    agg = (periods.where(F.col("student_id").isNotNull())
           .groupBy("student_id", "school_date")
           .agg(_n("num_periods_today"),
                *[F.count_if(preds[c]).cast("long").alias(f"num_periods_{c}_today")
                  for c in PERIOD_CLASSES]))
    return agg


def site_daily_summary(periods: DataFrame) -> DataFrame:
    """Per site and date: students with periods, periods, present and absent periods, present share."""
    agg = periods.groupBy("site_id", "school_date").agg(
        F.countDistinct("student_id").alias("n_students"),
        _n("n_periods"),
        F.count_if(F.col("is_present")).cast("long").alias("n_present"),
        F.count_if(~F.col("is_present")).cast("long").alias("n_absent"))
    return agg.withColumn("pct_present", rounded_percent("n_present", "n_periods"))


def history_site_daily_rates(history: DataFrame) -> DataFrame:
    """Per site, date and expeditions flag in stored history: day counts and shares."""
    agg = history.groupBy("site_id", "school_date", "is_expeditions").agg(
        _n("n_days"),
        F.count_if(F.col("is_present")).cast("long").alias("n_present"),
        F.count_if(F.col("is_present") & F.col("is_tardy")).cast("long").alias("n_tardy"))
    return agg.select("*", rounded_percent("n_present", "n_days").alias("pct_present"),
                      rounded_percent("n_tardy", "n_days").alias("pct_tardy"))


def history_student_ytd_rates(history: DataFrame) -> DataFrame:
    """Each student's stored day counts and present and present-tardy shares per academic year."""
    agg = (history.where(F.col("student_id").isNotNull())
           .groupBy("student_id", "academic_year")
           .agg(_n("n_days"),
                F.count_if(F.col("is_present")).alias("k_present"),
                F.count_if(F.col("is_present") & F.col("is_tardy")).alias("k_tardy")))
    return agg.select("student_id", "academic_year", "n_days",
                      rounded_percent("k_present", "n_days").alias("pct_present"),
                      rounded_percent("k_tardy", "n_days").alias("pct_tardy"))


def student_period_rates_by_year(periods: DataFrame) -> DataFrame:
    """Each student's period shares of the five rated classes per academic-year label."""
    preds = attendance_classes()
    agg = (periods.where(F.col("student_id").isNotNull())
           .groupBy("student_id", "academic_year")
           .agg(_n("n_periods"), *[F.count_if(preds[c]).alias(f"k_{c}") for c in RATE_CLASSES]))
    return agg.select("student_id", "academic_year", "n_periods", *[
        rounded_percent(f"k_{c}", "n_periods").alias(f"pct_periods_{c}") for c in RATE_CLASSES])


def latest_day_site_summary(latest: DataFrame) -> DataFrame:
    """Per visible site's latest stored day: rows, distinct students and present share."""
    agg = latest.groupBy("site_id", "school_date").agg(
        _n("n_rows"),
        F.countDistinct("student_id").alias("n_students"),
        F.count_if(F.col("is_present")).alias("k_present"))
    return agg.select("site_id", "school_date", "n_rows", "n_students",
                      rounded_percent("k_present", "n_rows").alias("pct_present"))


def approx_students_per_site(periods: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct students with period rows at each site.

    Each task sends one HyperLogLog sketch per site, so a very large school
    costs a fixed amount of memory. With 2**14 buckets the standard error is
    under 1%, and small sites are counted exactly.
    """
    return (periods.where(F.col("site_id").isNotNull()).groupBy("site_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("student_id", log2_buckets))
                 .cast("double").alias("approx_students")))


def present_rates_by_site(periods: DataFrame, year: int) -> DataFrame:
    """Each student's present-period share at each site over rows labelled ``year``."""
    rows = periods.where((F.col("academic_year") == F.lit(year))
                         & F.col("student_id").isNotNull() & F.col("site_id").isNotNull())
    agg = rows.groupBy("site_id", "student_id").agg(
        _n(), F.count_if(F.col("is_present")).alias("k"))
    return agg.select("site_id", "student_id", rounded_percent("k", "n").alias("rate"))


def approx_present_rate_quantiles(periods: DataFrame, year: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of students' present shares at each site.

    Quantiles come from mergeable per-task sketches (``percentile_approx``),
    whose rank error is at most 1/accuracy of the site's number of students.
    """
    rates = present_rates_by_site(periods, year)
    q = rates.groupBy("site_id").agg(
        F.percentile_approx("rate", [0.5, 0.9], accuracy).alias("q"))
    return q.select("site_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))



def chronic_absence(history: DataFrame, threshold_pct: int = 90) -> DataFrame:
    """Per site and academic year: students, chronically absent students and their share.

    A student is chronically absent at a site in a year when they were
    present on under ``threshold_pct`` percent of the stored days there on
    which their presence is known, tested exactly in integers. A day counts
    once however many rows it has, as present if any of them says so.
    Students without a known day are left out.
    """
    per_day = (history.where(F.col("student_id").isNotNull() & F.col("site_id").isNotNull()
                             & F.col("is_present").isNotNull())
               .groupBy("site_id", "academic_year", "student_id", "school_date")
               .agg(F.max("is_present").alias("is_present")))
    per_student = (per_day.groupBy("site_id", "academic_year", "student_id")
                   .agg(_n(), F.count_if(F.col("is_present")).alias("k")))
    chronic = F.col("k") * 100 < F.col("n") * threshold_pct
    per_site = per_student.groupBy("site_id", "academic_year").agg(
        F.count(F.lit(1)).alias("n_students"),
        F.count_if(chronic).cast("long").alias("n_chronic"))
    return per_site.withColumn("pct_chronic", rounded_percent("n_chronic", "n_students"))
