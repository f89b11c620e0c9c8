"""Per-student attendance metrics for a run date.

Every metric depends only on the student, so each family is one grouped
aggregate of ``count_if`` terms: Spark combines partial counts before the
shuffle, and a student with very many rows still sends one partial row per
task. Percentages use the exact half-up rounding of ``rounded_percent``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.classes import (
    DAY_CLASSES,
    PERIOD_CLASSES,
    RATE_CLASSES,
    count_in_class,
)
from rollbook.functions.dates import academic_year_of, academic_year_start
from rollbook.functions.rates import rounded_percent
from rollbook.functions.windows import window_conditional_count, window_row_count
from rollbook.operators.calendar import RunCalendar, in_trailing_window
from rollbook.operators.dates import RunDates



def _count(condition: str, alias: str) -> Column:
    return F.expr(f"CAST(count_if({condition}) AS BIGINT)").alias(alias)


def class_counts(prefix: str, within: str | None = None,
                 classes: list[str] = PERIOD_CLASSES) -> list[Column]:
    """count_if terms: rows (``<prefix>_n``) and rows of each class, within a SQL condition."""
    return [_count(within or "TRUE", f"{prefix}_n")] + [
        count_in_class(c, within).alias(f"{prefix}_{c}") for c in classes]


def with_cutoffs(df: DataFrame, calendar: DataFrame, run_date: dt.date,
                 cutoffs: DataFrame | None = None) -> DataFrame:
    """Attach each row's site cutoff and an ``in_window`` flag for the trailing window.

    The cutoff table has one row per school, so it is broadcast after a size check.
    """
    if cutoffs is None:
        cutoffs = RunCalendar(calendar, RunDates.one(run_date), run_date).cutoffs()
    return (df.join(cutoffs, "site_id", "left")
            .withColumn("in_window", in_trailing_window()))


def year_to_date_filter(periods: DataFrame, run_date: dt.date) -> DataFrame:
    """Period rows labelled with the run date's academic year, dated up to the run date."""
    ay = academic_year_of(run_date)
    return periods.where((F.col("academic_year") == F.lit(ay))
                         & (F.col("school_date") <= F.lit(run_date)))


def trailing_school_days_filter(periods: DataFrame, calendar: DataFrame,
                                run_date: dt.date) -> DataFrame:
    """Year-to-date period rows on or after their own site's trailing cutoff."""
    ytd = year_to_date_filter(periods, run_date)
    cols = periods.columns
    return with_cutoffs(ytd, calendar, run_date).where(F.col("in_window")).select(*cols)


def count_columns(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_n").alias("num_periods_today")] + [
        F.col(f"{prefix}_{c}").alias(f"num_periods_{c}_today") for c in PERIOD_CLASSES]


def rate_columns(prefix: str, suffix: str, guard: Column | None = None) -> list[Column]:
    def rate(c: str) -> Column:
        pct = rounded_percent(f"{prefix}_{c}", f"{prefix}_n")
        return pct if guard is None else F.when(guard, pct)
    return [rate(c).alias(f"pct_periods_{c}_{suffix}") for c in RATE_CLASSES]


def period_counts_today(periods: DataFrame, run_date: dt.date) -> DataFrame:
    """Eight class counts of each student's period rows on the run date, at any site."""
    today = periods.where((F.col("school_date") == F.lit(run_date))
                          & F.col("student_id").isNotNull())
    agg = today.groupBy("student_id").agg(*class_counts("d"))
    return agg.select("student_id", *count_columns("d"))


def period_rates_ytd(periods: DataFrame, run_date: dt.date) -> DataFrame:
    """Year-to-date period rates of students with a year-to-date row on the run date."""
    ytd = year_to_date_filter(periods, run_date).where(F.col("student_id").isNotNull())
    agg = ytd.groupBy("student_id").agg(
        *class_counts("y", classes=RATE_CLASSES),
        _count(f"school_date = DATE '{run_date}'", "on_day"))
    return agg.where(F.col("on_day") > 0).select("student_id", *rate_columns("y", "ytd"))


def period_rates_trailing(periods: DataFrame, calendar: DataFrame,
                          run_date: dt.date) -> DataFrame:
    """Period rates over each student's trailing-window rows, for students with a row on the run date."""
    rows = trailing_school_days_filter(periods, calendar, run_date) \
        .where(F.col("student_id").isNotNull())
    agg = rows.groupBy("student_id").agg(
        *class_counts("w", classes=RATE_CLASSES),
        _count(f"school_date = DATE '{run_date}'", "on_day"))
    return agg.where(F.col("on_day") > 0).select(
        "student_id", *rate_columns("w", "prior_5_school_days"))


def period_metrics(periods: DataFrame, calendar: DataFrame, run_date: dt.date,
                   cutoffs: DataFrame | None = None,
                   year_start_bound: bool = False) -> DataFrame:
    """All 18 period columns of the daily snapshot in one pass over the period rows.

    Reads rows dated the run date (any label) or labelled with its academic
    year and dated up to it, groups them once by student and keeps students
    with a row on the run date. The ten rates stay NULL unless one of those
    rows also carries the run date's academic year.

    Rows are chosen by their academic-year label, which says nothing about
    their date, so by default every date up to the run date is scanned.
    ``year_start_bound=True`` also bounds the scan below by the first day of
    the academic year, pruning older date partitions; use it when labels
    never run ahead of their dates.
    """
    ay = academic_year_of(run_date)
    on_day = f"school_date = DATE '{run_date}'"
    in_year = f"academic_year = {ay}"
    rows = periods.where(F.col("student_id").isNotNull()
                         & (F.col("school_date") <= F.lit(run_date))
                         & F.expr(f"{on_day} OR {in_year}"))
    if year_start_bound:
        rows = rows.where(F.col("school_date") >= F.lit(academic_year_start(ay)))
    rows = with_cutoffs(rows, calendar, run_date, cutoffs)
    agg = rows.groupBy("student_id").agg(
        *class_counts("d", on_day),
        *class_counts("y", in_year, RATE_CLASSES),
        *class_counts("w", f"{in_year} AND in_window", RATE_CLASSES),
        _count(f"{in_year} AND {on_day}", "year_on_day"))
    rated = F.col("year_on_day") > 0
    return agg.where(F.col("d_n") > 0).select(
        "student_id", *count_columns("d"),
        *rate_columns("y", "ytd", rated),
        *rate_columns("w", "prior_5_school_days", rated))


def union_today_with_history(base: DataFrame, history: DataFrame, run_date: dt.date) -> DataFrame:
    """Day rows for year-to-date rates: the run date's base rows (with state)
    and this year's earlier stored rows (state NULL, repeats kept)."""
    ay = academic_year_of(run_date)
    earlier = (history.where((F.col("school_date") < F.lit(run_date))
                             & (F.col("academic_year") == F.lit(ay)))
               .select(*schemas.BASE_COLUMNS, F.lit(None).cast("string").alias("state")))
    return base.select(*schemas.BASE_COLUMNS, "state").unionByName(earlier)


def _day_counts(prefix: str, within: str | None = None) -> list[Column]:
    return class_counts(prefix, within, DAY_CLASSES)


def stored_day_counts(history: DataFrame, calendar: DataFrame, run_date: dt.date,
                      cutoffs: DataFrame | None = None,
                      year_start_bound: bool = False) -> DataFrame:
    """This year's earlier stored day rows reduced to counts per student.

    Columns: student_id, then rows, present and present-tardy counts for the
    year (``hy_*``) and for the trailing window (``hw_*``). Partial counts
    are combined before the shuffle.
    """
    ay = academic_year_of(run_date)
    stored = history.where((F.col("school_date") < F.lit(run_date))
                           & (F.col("academic_year") == F.lit(ay))
                           & F.col("student_id").isNotNull())
    if year_start_bound:
        stored = stored.where(F.col("school_date") >= F.lit(academic_year_start(ay)))
    stored = with_cutoffs(stored.select("student_id", "site_id", "school_date",
                                        "is_present", "is_tardy"), calendar, run_date, cutoffs)
    return stored.groupBy("student_id").agg(
        *_day_counts("hy"), *_day_counts("hw", "in_window"))


def day_metrics(base: DataFrame, history: DataFrame, calendar: DataFrame,
                run_date: dt.date, cutoffs: DataFrame | None = None) -> DataFrame:
    """Day rates per (state, student): year to date and over the trailing window.

    A student's day rows are the run date's distinct base rows of that state
    plus every earlier stored row of the student's academic year, at any site
    or state. Stored rows are reduced to counts per student once (partial
    aggregation before the shuffle) and then added to each state's own counts.
    """
    stored_counts = stored_day_counts(history, calendar, run_date, cutoffs)
    # Every base row is dated the run date, which is inside every site's window.
    own = (base.where(F.col("student_id").isNotNull())
           .groupBy("state", "student_id").agg(*_day_counts("b")))
    joined = own.join(stored_counts, "student_id", "left")

    totals = [F.expr(f"b_{c} + coalesce({p}_{c}, 0)").alias(f"t{p}_{c}")
              for p in ("hy", "hw") for c in ["n", *DAY_CLASSES]]
    return joined.select("state", "student_id", *totals).select(
        "state", "student_id",
        rounded_percent("thy_present", "thy_n").alias("pct_days_present_ytd"),
        rounded_percent("thy_present_tardy", "thy_n").alias("pct_days_tardy_ytd"),
        rounded_percent("thw_present", "thw_n").alias("pct_days_present_prior_5_school_days"),
        rounded_percent("thw_present_tardy", "thw_n").alias("pct_days_tardy_prior_5_school_days"),
    )


def attach_day_rates(base: DataFrame, history: DataFrame, calendar: DataFrame,
                     run_date: dt.date, cutoffs: DataFrame | None = None,
                     year_start_bound: bool = False) -> DataFrame:
    """Base rows with their four day rates, computed without evaluating the base rows twice.

    The base rows' own counts per (state, student) are window counts over
    the same rows; stored history is reduced to counts per student and
    joined once. Rows with a NULL student get NULL rates; their window
    partition is spread by a row hash so they do not gather in one task.
    """
    from rollbook.operators.joins import NULL_KEY_BUCKETS, left_join_nonnull

    stored_counts = stored_day_counts(history, calendar, run_date, cutoffs, year_start_bound)

    spread = F.when(F.col("student_id").isNull(),
                    F.pmod(F.expr("xxhash64(*)"), F.lit(NULL_KEY_BUCKETS))
                    ).otherwise(F.lit(0))
    own = ["state", "student_id", "_own_spread"]
    counted = base.withColumn("_own_spread", spread).select(
        *base.columns,
        window_row_count(own).alias("b_n"),
        window_conditional_count(F.col("is_present"), own).alias("b_present"),
        window_conditional_count(F.col("is_present") & F.col("is_tardy"), own)
        .alias("b_present_tardy"))
    joined = left_join_nonnull(counted, stored_counts, ["student_id"])
    totals = [F.expr(f"b_{c} + coalesce({p}_{c}, 0)").alias(f"t{p}_{c}")
              for p in ("hy", "hw") for c in ["n", *DAY_CLASSES]]
    known = F.col("student_id").isNotNull()
    return joined.select(*base.columns, *totals).select(
        *base.columns,
        F.when(known, rounded_percent("thy_present", "thy_n")).alias("pct_days_present_ytd"),
        F.when(known, rounded_percent("thy_present_tardy", "thy_n")).alias("pct_days_tardy_ytd"),
        F.when(known, rounded_percent("thw_present", "thw_n"))
        .alias("pct_days_present_prior_5_school_days"),
        F.when(known, rounded_percent("thw_present_tardy", "thw_n"))
        .alias("pct_days_tardy_prior_5_school_days"),
    )
