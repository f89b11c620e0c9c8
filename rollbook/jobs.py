"""Packaged jobs: each takes a session and a source folder of input tables.

A source folder holds one ``<table>.parquet`` per input (school_calendar,
school_terms, enrolment_roster, period_attendance, sis_ca_attendance,
sis_wa_attendance, attendance_history). Each job returns a DataFrame; jobs
that write a history table do so in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back.

Keyword parameters default to the standard daily run used in the examples:
run date 2024-11-18, loaded the same day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.classes import attendance_classes as _class_predicates
from rollbook.functions.dates import academic_year_of
from rollbook.functions.presence import STATE_FEEDS
from rollbook.operators import calendar as cal
from rollbook.operators import daily, metrics
from rollbook.operators.dates import RunDates
from rollbook import session
from rollbook.functions import dates as dates_fn
from rollbook.operators import absence, enrolment, latest, quality, risk, summaries
from rollbook.plans import backfill as bf
from rollbook.plans import history as hist
from rollbook.plans import repair
from rollbook.plans import run as runs
from rollbook.plans.snapshot import daily_attendance as _daily_attendance
from rollbook.sources import feeds as feed_io
from rollbook.sources import tables
from rollbook.sources.tables import load_inputs, scan_period_attendance, table_path

RUN_DATE = dt.date(2024, 11, 18)


def _inputs(spark: SparkSession, source: str):
    return load_inputs(spark, source)


# ---------------------------------------------------------------- snapshot

def daily_attendance(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE,
                     as_of: dt.date | None = None) -> DataFrame:
    """The 34-column daily snapshot for the run date (loaded on ``as_of``, default the run date)."""
    return _daily_attendance(_inputs(spark, source), run_date, as_of=as_of or run_date)


def daily_base(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The twelve day-level columns for CA and WA students at schools in session."""
    base = daily.daily_base(_inputs(spark, source), RunDates.one(run_date), as_of=run_date)
    return base.select(*schemas.BASE_COLUMNS)


def day_rates_ytd(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Year-to-date day rates per state and student."""
    inputs = _inputs(spark, source)
    base = daily.daily_base(inputs, RunDates.one(run_date), as_of=run_date)
    return metrics.day_metrics(base, inputs.history, inputs.calendar, run_date).select(
        "state", "student_id", "pct_days_present_ytd", "pct_days_tardy_ytd")


def day_rates_trailing(spark: SparkSession, source: str,
                       run_date: dt.date = RUN_DATE) -> DataFrame:
    """Day rates over the last five school days, per state and student."""
    inputs = _inputs(spark, source)
    base = daily.daily_base(inputs, RunDates.one(run_date), as_of=run_date)
    return metrics.day_metrics(base, inputs.history, inputs.calendar, run_date).select(
        "state", "student_id", "pct_days_present_prior_5_school_days",
        "pct_days_tardy_prior_5_school_days")


def period_counts_today(spark: SparkSession, source: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Class-period counts per student on the run date."""
    periods = scan_period_attendance(spark, table_path(source, "period_attendance"),
                                     start=run_date, end=run_date)
    return metrics.period_counts_today(periods, run_date)


def period_rates_ytd(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Year-to-date period rates per student with periods on the run date."""
    periods = scan_period_attendance(spark, table_path(source, "period_attendance"),
                                     end=run_date)
    return metrics.period_rates_ytd(periods, run_date)


def period_rates_trailing(spark: SparkSession, source: str,
                          run_date: dt.date = RUN_DATE) -> DataFrame:
    """Trailing five-school-day period rates per student with periods on the run date."""
    inputs = _inputs(spark, source)
    return metrics.period_rates_trailing(inputs.periods, inputs.calendar, run_date)


def union_today_with_history(spark: SparkSession, source: str,
                             run_date: dt.date = RUN_DATE) -> DataFrame:
    """The run date's base rows and this year's earlier stored rows."""
    inputs = _inputs(spark, source)
    base = daily.daily_base(inputs, RunDates.one(run_date), as_of=run_date)
    return metrics.union_today_with_history(base, inputs.history, run_date)


# ------------------------------------------------------------ base pieces

def schools_in_session(spark: SparkSession, source: str,
                       run_date: dt.date = RUN_DATE) -> DataFrame:
    """Sites in session on the run date with their expeditions flags."""
    inputs = _inputs(spark, source)
    return cal.schools_in_session(inputs.calendar, RunDates.one(run_date)).select(
        "site_id", "is_ms_expeditions", "is_hs_expeditions")


def roster_on_day(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Roster rows of the run date for the fed states."""
    inputs = _inputs(spark, source)
    return daily.roster_on_day(inputs.roster, RunDates.one(run_date))


def sis_on_day(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Feed rows dated the run date with presence applied."""
    inputs = _inputs(spark, source)
    return daily.sis_on_day(inputs.feeds, RunDates.one(run_date)).select(
        "state", "sis_student_id", "value", "is_present")


def first_period_attendance(spark: SparkSession, source: str,
                            run_date: dt.date = RUN_DATE) -> DataFrame:
    """First-period rows of the run date at sites in session."""
    inputs = _inputs(spark, source)
    return daily.first_period_attendance(inputs.periods, inputs.calendar,
                                         RunDates.one(run_date)).select(
        *schemas.PERIOD_ATTENDANCE.fieldNames())


def enrolled_in_session(spark: SparkSession, source: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Roster rows paired with in-session calendar rows of their site."""
    inputs = _inputs(spark, source)
    return daily.enrolled_in_session(inputs.roster, inputs.calendar, RunDates.one(run_date))


def attach_sis(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Enrolled students with their feed value and presence."""
    inputs = _inputs(spark, source)
    return daily.attach_sis(inputs.roster, inputs.calendar, inputs.feeds, RunDates.one(run_date))


def attach_first_period(spark: SparkSession, source: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Enrolled students with their first-period tardy flag from any open site."""
    inputs = _inputs(spark, source)
    return daily.attach_first_period(inputs.roster, inputs.calendar, inputs.periods,
                                     RunDates.one(run_date))


def state_presence_rule(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct (state, feed value) with the presence it gives."""
    inputs = _inputs(spark, source)
    typed = feed_io.ingest_sis_feeds(inputs.feeds)
    return typed.select("state", "value", "is_present").distinct()


def attendance_classes(spark: SparkSession, source: str) -> DataFrame:
    """Each combination of period flags with its row count and attendance classes."""
    inputs = _inputs(spark, source)
    flags = ["is_present", "is_tardy", "is_excused", "is_unreconciled_absence"]
    combos = inputs.periods.groupBy(*flags).agg(F.count(F.lit(1)).alias("n_rows"))
    preds = _class_predicates()
    return combos.select(*flags, "n_rows", *[
        F.coalesce(preds[c], F.lit(False)).alias(f"is_class_{c}")
        for c in ["present", "present_tardy", "present_not_tardy", "absent",
                  "absent_unreconciled", "absent_excused", "absent_unexcused"]])


def year_to_date_filter(spark: SparkSession, source: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Period rows of the run date's academic year up to the run date."""
    periods = scan_period_attendance(spark, table_path(source, "period_attendance"),
                                     end=run_date)
    return metrics.year_to_date_filter(periods, run_date)


def trailing_school_days_filter(spark: SparkSession, source: str,
                                run_date: dt.date = RUN_DATE) -> DataFrame:
    """Year-to-date period rows inside their site's trailing five-school-day window."""
    inputs = _inputs(spark, source)
    return metrics.trailing_school_days_filter(inputs.periods, inputs.calendar, run_date)


def parse_sis_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct feed date text with the date it reads as (or NULL)."""
    inputs = _inputs(spark, source)
    typed = feed_io.ingest_sis_feeds(inputs.feeds)
    return typed.select("raw_date").distinct().select(
        "raw_date", feed_io.lenient_date("raw_date").alias("school_date"))


def ingest_sis_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Both state feeds in one typed table with parsed dates and presence.

    Rows whose date doesn't parse are counted for each state while the table is
    read; ``sources.feeds.read_feeds`` gives the counts to callers, and query
    listeners see them too.
    """
    feeds = {code: feed_io.read_feed(spark, table_path(source, feed.table), feed) for code, feed in STATE_FEEDS.items()}
    return feed_io.read_feeds(feeds).rows


# --------------------------------------------------------------- calendar

def academic_year_of_dates(spark: SparkSession, source: str) -> DataFrame:
    """Academic-year label of each calendar date."""
    return cal.academic_year_of_dates(_inputs(spark, source).calendar)


def school_day_distance(spark: SparkSession, source: str,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """School days of each site between each earlier calendar date and the run date."""
    return cal.school_day_distance(_inputs(spark, source).calendar, run_date)


def trailing_cutoffs(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Each site's first date of the five-school-day window ending on the run date."""
    return cal.trailing_cutoffs(_inputs(spark, source).calendar, run_date)


def eligible_run_dates(spark: SparkSession, source: str) -> DataFrame:
    """Calendar dates inside a school year and not at the weekend."""
    inputs = _inputs(spark, source)
    return cal.eligible_run_dates(inputs.calendar, inputs.terms)


def missing_period_data(spark: SparkSession, source: str) -> DataFrame:
    """School days at each site with no class-period rows loaded."""
    inputs = _inputs(spark, source)
    return cal.missing_period_data(inputs.calendar, inputs.periods)


def calendar_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Site-dates missing from, or listed several times in, the calendar."""
    return cal.calendar_anomalies(_inputs(spark, source).calendar)


def current_academic_year(run_date: dt.date = RUN_DATE) -> int:
    """Academic-year label of a run date."""
    return academic_year_of(run_date)


# ------------------------------------------------------- history table

def _history_source(spark: SparkSession, source: str) -> DataFrame:
    return tables.scan_attendance_history(spark, table_path(source, "attendance_history"))


def _seeded_table(spark: SparkSession, source: str, label: str) -> str:
    """A new history table in the work area holding the stored rows with NULL metrics."""
    path = session.work_area(spark, label) + "/history"
    hist.create_history_table(spark, path, seed=_history_source(spark, source))
    return path


def daily_attendance_run(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Run the daily load into a history table seeded from the stored rows; the run date's rows after it."""
    table = _seeded_table(spark, source, "daily-run")
    runs.daily_attendance_run(spark, _inputs(spark, source), table, run_date, as_of=run_date, wait_for_periods=False)
    return hist.read_history(spark, table).where(F.col("school_date") == F.lit(run_date))


def reload_attendance_day(spark: SparkSession, source: str,
                          run_date: dt.date = RUN_DATE) -> DataFrame:
    """Run the daily load twice for the same date; the whole table afterwards."""
    table = _seeded_table(spark, source, "reload")
    inputs = _inputs(spark, source)
    for _ in range(2):
        runs.daily_attendance_run(spark, inputs, table, run_date, as_of=run_date, wait_for_periods=False)
    return hist.read_history(spark, table)


def publish_view(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """After the daily load, the rows of the latest-day view."""
    table = _seeded_table(spark, source, "view")
    view = "daily_attendance_latest_" + table.rsplit("-", 1)[-1].split("/")[0]
    runs.daily_attendance_run(spark, _inputs(spark, source), table, run_date, as_of=run_date,
                              view_name=view, wait_for_periods=False)
    return spark.table(view)


def replace_day(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE,
                also: tuple[dt.date, ...] = (dt.date(2024, 11, 15),)) -> DataFrame:
    """Replace the run date and other listed dates with the run date's snapshot; the whole table."""
    table = _seeded_table(spark, source, "replace")
    inputs = _inputs(spark, source).with_history(hist.read_history_base(spark, table))
    rows = _daily_attendance(inputs, run_date, as_of=run_date)
    hist.replace_days(spark, rows, table, [run_date, *also])
    return hist.read_history(spark, table)


def append_rows(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Append the run date's snapshot to the stored rows without deduplication; the whole table."""
    table = _seeded_table(spark, source, "append")
    inputs = _inputs(spark, source).with_history(hist.read_history_base(spark, table))
    rows = _daily_attendance(inputs, run_date, as_of=run_date)
    hist.append_rows(hist.stage_rows(spark, rows), table)
    return hist.read_history(spark, table)


def delete_day(spark: SparkSession, source: str, day: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Remove one school date from a table of the stored rows; the twelve base columns afterwards."""
    table = _seeded_table(spark, source, "delete")
    hist.delete_days(spark, table, [day])
    return hist.read_history_base(spark, table)


def latest_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Stored rows of each visible site's latest school date."""
    return hist.latest_rows(_history_source(spark, source))


def exclude_sites(spark: SparkSession, source: str) -> DataFrame:
    """Stored rows without the hidden site (and without rows of unknown site)."""
    return latest.exclude_sites(_history_source(spark, source))


def last_day_per_site(spark: SparkSession, source: str) -> DataFrame:
    """Latest stored school date of each site."""
    return latest.last_day_per_site(_history_source(spark, source))


def scan_school_calendar(spark: SparkSession, source: str) -> DataFrame:
    """The calendar read with its declared schema."""
    return tables.scan_school_calendar(spark, table_path(source, "school_calendar"))


def scan_enrolment_roster(spark: SparkSession, source: str) -> DataFrame:
    """The roster read with its declared schema."""
    return tables.scan_enrolment_roster(spark, table_path(source, "enrolment_roster"))


def scan_period_attendance_for_run(spark: SparkSession, source: str,
                                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Period rows of the dates one daily run needs: its academic year up to the run date."""
    return scan_period_attendance(spark, table_path(source, "period_attendance"),
                                  start=dates_fn.academic_year_start(academic_year_of(run_date)),
                                  end=run_date)


def scan_attendance_history(spark: SparkSession, source: str) -> DataFrame:
    """The twelve base columns of stored history (empty if none is stored)."""
    return _history_source(spark, source)


# --------------------------------------------------------------- backfill

BACKFILL_START = dt.date(2024, 11, 18)
BACKFILL_END = dt.date(2024, 12, 20)
SPAN_START = dt.date(2024, 4, 1)
SPAN_END = dt.date(2024, 12, 20)


def attendance_backfill(spark: SparkSession, source: str, start: dt.date = BACKFILL_START,
                        end: dt.date = BACKFILL_END) -> DataFrame:
    """Backfill a range of run dates into a table seeded from the stored rows; the range's rows after it."""
    table = _seeded_table(spark, source, "backfill")
    bf.backfill(spark, _inputs(spark, source), table, start, end, view_name=None)
    return hist.read_history(spark, table).where(
        (F.col("school_date") >= F.lit(start)) & (F.col("school_date") <= F.lit(end)))


def rebuild_history(spark: SparkSession, source: str, start: dt.date = SPAN_START,
                    end: dt.date = SPAN_END) -> DataFrame:
    """Rebuild the history table from nothing by loading every run date of the span in order."""
    table = session.work_area(spark, "rebuild") + "/history"
    bf.backfill(spark, _inputs(spark, source), table, start, end, view_name=None)
    return hist.read_history(spark, table)


# ------------------------------------------------------ quality reports

def _typed_feeds(spark: SparkSession, source: str) -> DataFrame:
    return feed_io.ingest_sis_feeds(_inputs(spark, source).feeds)


def period_counts_all_days(spark: SparkSession, source: str) -> DataFrame:
    """Daily period counts of every student and school date."""
    return summaries.period_counts_all_days(_inputs(spark, source).periods)


def site_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per site and date period summary."""
    return summaries.site_daily_summary(_inputs(spark, source).periods)


def history_site_daily_rates(spark: SparkSession, source: str) -> DataFrame:
    """Per site, date and expeditions flag day rates of stored history."""
    return summaries.history_site_daily_rates(_history_source(spark, source))


def history_student_ytd_rates(spark: SparkSession, source: str) -> DataFrame:
    """Stored day shares per student and academic year."""
    return summaries.history_student_ytd_rates(_history_source(spark, source))


def student_period_rates_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Period shares per student and academic-year label."""
    return summaries.student_period_rates_by_year(_inputs(spark, source).periods)


def latest_day_site_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows, students and present share of each visible site's latest stored day."""
    return summaries.latest_day_site_summary(hist.latest_rows(_history_source(spark, source)))


def approx_students_per_site(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct students with period rows per site."""
    return summaries.approx_students_per_site(_inputs(spark, source).periods)


def approx_present_rate_quantiles(spark: SparkSession, source: str,
                                  run_date: dt.date = RUN_DATE) -> DataFrame:
    """Approximate median and 90th percentile of students' present shares per site this year."""
    return summaries.approx_present_rate_quantiles(_inputs(spark, source).periods, academic_year_of(run_date))


def sis_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Feed student-days with disagreeing values."""
    return quality.sis_conflicts(_typed_feeds(spark, source))


def roster_without_sis(spark: SparkSession, source: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Enrolled students at open sites with no feed row on the run date."""
    inputs = _inputs(spark, source)
    return quality.roster_without_sis(inputs.roster, inputs.calendar, feed_io.ingest_sis_feeds(inputs.feeds),
                   run_date)


def sis_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Feed rows that belong to no roster student."""
    inputs = _inputs(spark, source)
    return quality.sis_orphans(feed_io.ingest_sis_feeds(inputs.feeds), inputs.roster)


def periods_without_roster(spark: SparkSession, source: str) -> DataFrame:
    """Per date, period rows whose student has no roster row that day."""
    inputs = _inputs(spark, source)
    return quality.periods_without_roster(inputs.periods, inputs.roster)


def duplicate_period_rows(spark: SparkSession, source: str) -> DataFrame:
    """Period rows loaded more than once."""
    return quality.duplicate_period_rows(_inputs(spark, source).periods)


def late_period_rows(spark: SparkSession, source: str) -> DataFrame:
    """Per date, late-loaded period rows and the largest delay."""
    return quality.late_period_rows(_inputs(spark, source).periods)


def academic_year_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose academic-year label disagrees with their date, per source table."""
    inputs = _inputs(spark, source)
    return quality.academic_year_mismatches({"enrolment_roster": inputs.roster,
                       "period_attendance": inputs.periods,
                       "attendance_history": inputs.history})


def roster_state_values(spark: SparkSession, source: str) -> DataFrame:
    """Roster state texts that are not an exact known code."""
    return quality.roster_state_values(_inputs(spark, source).roster)


def cross_state_enrolments(spark: SparkSession, source: str) -> DataFrame:
    """Student-days enrolled in both fed states."""
    return quality.cross_state_enrolments(_inputs(spark, source).roster)


def site_changes(spark: SparkSession, source: str) -> DataFrame:
    """Changes of school between consecutive enrolment days."""
    return quality.site_changes(_inputs(spark, source).roster)


def history_drift(spark: SparkSession, source: str,
                  day: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Stored versus recomputed day tuples of a date."""
    return quality.history_drift(_inputs(spark, source), day)


# ------------------------------------------------------------ absence risk

def absence_risk_model(spark: SparkSession, source: str,
                       split: dt.date = dt.date(2024, 10, 15)) -> DataFrame:
    """Risk of being absent on the next school day for each student enrolled on the latest stored day.

    The model learns from stored days before ``split``.
    """
    inputs = _inputs(spark, source)
    rows = session.materialise(spark, risk.features(inputs.history, inputs.periods), "risk-features")
    latest = inputs.history.agg(F.max("school_date")).first()[0]
    enrolled = daily.roster_on_day(inputs.roster, RunDates.one(latest))
    return risk.score(risk.train(rows, split), rows, enrolled, inputs.calendar, latest)


def chronic_absence(spark: SparkSession, source: str) -> DataFrame:
    """Chronically absent students (present under 90% of stored days) per site and academic year."""
    return summaries.chronic_absence(_history_source(spark, source))


# ------------------------------------------- absences and attended days

def absence_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Every unbroken run of absent school days of each student, and whether it still goes on."""
    return absence.absence_streaks(_history_source(spark, source))


def average_daily_attendance(spark: SparkSession, source: str) -> DataFrame:
    """Monthly average daily attendance per school and for each whole state."""
    inputs = _inputs(spark, source)
    return absence.average_daily_attendance(
        inputs.roster, inputs.calendar, feed_io.ingest_sis_feeds(inputs.feeds), list(inputs.feeds)).select(
        "state", "site_id", "month", "n_school_days", "n_enrolled_days", "n_without_value", "days_attended",
        "average_daily_attendance")


def feed_period_contradictions(spark: SparkSession, source: str) -> DataFrame:
    """Student-days on which the state feed and all class periods say the opposite."""
    inputs = _inputs(spark, source)
    return absence.feed_period_contradictions(inputs.roster, inputs.periods, feed_io.ingest_sis_feeds(inputs.feeds))


def history_backfill_audit(spark: SparkSession, source: str, start: dt.date = SPAN_START,
                           end: dt.date = SPAN_END) -> DataFrame:
    """Rebuild the history table, then set what was written for each date and state beside the inputs."""
    inputs = _inputs(spark, source)
    return absence.backfill_audit(rebuild_history(spark, source, start, end), inputs.roster, inputs.calendar,
                                  inputs.terms, start, end, list(inputs.feeds))


def absence_surges(spark: SparkSession, source: str) -> DataFrame:
    """Days on which unusually many students of a school were absent."""
    return absence.absence_surges(_history_source(spark, source))


# --------------------------------------------------- enrolment and repairs

def enrolment_spells(spark: SparkSession, source: str) -> DataFrame:
    """From when to when each student was on each school's roll."""
    inputs = _inputs(spark, source)
    return enrolment.enrolment_spells(inputs.roster, inputs.calendar)


def skipped_classes(spark: SparkSession, source: str) -> DataFrame:
    """Class periods that students skip without excuse on days they are at school."""
    return enrolment.skipped_classes(scan_period_attendance(spark, table_path(source, "period_attendance")))


def repair_history(spark: SparkSession, source: str) -> DataFrame:
    """The stored history after surplus rows of repeated loads were moved to a table of their own."""
    area = session.work_area(spark, "repair")
    hist.create_history_table(spark, f"{area}/history", seed=_history_source(spark, source))
    repair.repair_history(spark, f"{area}/history", f"{area}/surplus")
    return hist.read_history_base(spark, f"{area}/history")


def late_correction_reload(spark: SparkSession, source: str, load_date: dt.date = dt.date(2024, 11, 16),
                           last_run: dt.date = dt.date(2024, 11, 9)) -> DataFrame:
    """The history after the days that new class periods can have changed were loaded again."""
    inputs = _inputs(spark, source)
    table = session.work_area(spark, "corrections") + "/history"
    hist.create_history_table(spark, table, seed=inputs.history)
    for day, sites in repair.reload_corrected_days(spark, inputs, table, load_date, last_run).items():
        print(f"{day} waits for class periods of schools {sites}")
    return hist.read_history(spark, table)
