"""The daily load: gate the date, create the table, replace the date, publish the view."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.calendar import WEEKEND
from rollbook.operators.daily import FED_STATES, sites_without_periods
from rollbook.operators.dates import RunDates
from rollbook.plans import history as hist
from rollbook.plans.snapshot import daily_attendance
from rollbook.plans.totals import add_loads, read_totals
from rollbook.sources.tables import AttendanceInputs


@dataclass
class RunOutcome:
    run_date: dt.date
    loaded: bool
    reason: str


def is_run_date(terms: DataFrame, day: dt.date,
                skip_weekdays: tuple[int, ...] = WEEKEND) -> bool:
    """Whether the daily load runs on ``day``: inside a school-year span and not skipped."""
    if day.isoweekday() in skip_weekdays:
        return False
    inside = terms.where((F.col("start_date") <= F.lit(day)) & (F.col("end_date") >= F.lit(day)))
    return inside.limit(1).count() > 0


def daily_attendance_run(spark: SparkSession, inputs: AttendanceInputs, table: str,
                         run_date: dt.date, as_of: dt.date | str | None = "yesterday",
                         view_name: str = hist.LATEST_VIEW,
                         states: tuple[str, ...] = FED_STATES,
                         skip_weekdays: tuple[int, ...] = WEEKEND,
                         wait_for_periods: bool = True,
                         period_totals: str | None = None) -> RunOutcome:
    """Load one run date into the history table at ``table``.

    Outside the school year or on a skipped weekday nothing changes.
    Otherwise the table is created if absent, the date's rows for every state
    are replaced by the snapshot of all fed states in one write (a date with
    no school in session ends up empty), and the latest-day view is replaced.
    Day rates read the table's own earlier rows. Rows are stamped with the day
    before the load, so a rerun shows when it was loaded; ``as_of`` gives another
    date, and None each row's own. Unless ``wait_for_periods`` is off, nothing changes until every school with enrolled students in session has
    class-period rows for the date. ``period_totals`` names a table in which
    class-period totals are kept from load to load, so that a load reads only
    period rows that it hasn't counted yet.
    """
    if not is_run_date(inputs.terms, run_date, skip_weekdays):
        return RunOutcome(run_date, False, "not a run date")
    if wait_for_periods:
        missing = sites_without_periods(inputs, RunDates.one(run_date), states).orderBy("site_id").collect()
        if missing:
            sites = ", ".join(str(row.site_id) for row in missing)
            return RunOutcome(run_date, False, f"no class periods yet from schools {sites}")
    hist.create_history_table(spark, table)
    stored = hist.read_history_base(spark, table)
    totals = None
    if period_totals:
        add_loads(inputs.periods, period_totals)
        totals = read_totals(spark, period_totals)
    rows = daily_attendance(inputs.with_history(stored), run_date, as_of=as_of, states=states, period_totals=totals)
    hist.replace_days(spark, rows, table, [run_date])
    hist.publish_view(spark, table, view_name)
    return RunOutcome(run_date, True, "loaded")
