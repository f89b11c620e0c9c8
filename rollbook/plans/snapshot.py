"""The daily attendance snapshot: 34 columns per day row of the fed states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from rollbook import schemas
from rollbook.operators.calendar import RunCalendar
from rollbook.operators.daily import FED_STATES, daily_base
from rollbook.operators.dates import RunDates
from rollbook.operators.joins import left_join_nonnull
from rollbook.operators.metrics import attach_day_rates, period_metrics
from rollbook.plans.totals import period_metrics_from_totals
from rollbook.sources.tables import AttendanceInputs


def daily_attendance(inputs: AttendanceInputs, run_date: dt.date,
                     as_of: dt.date | str | None = None,
                     states: tuple[str, ...] = FED_STATES,
                     base: DataFrame | None = None,
                     year_start_bound: bool = False,
                     period_totals: DataFrame | None = None) -> DataFrame:
    """Day rows of the run date with period counts and day and period rates.

    The plan is the base rows with their day rates (window counts of the
    base rows per state and student plus this year's stored history reduced
    to counts per student) left-joined to the 18 period columns per student
    from one pass over this year's period rows. Both joined sides are unique
    per key, so the joins keep the base rows' multiplicity. Rows with a NULL
    student get NULL metrics and are spread over many tasks.

    ``year_start_bound=True`` limits the stored-history and period scans to
    the run date's academic year by date as well as by label, which prunes
    older date partitions; it is exact when labels never run ahead of dates.
    With ``period_totals``, stored by ``plans.totals``, period metrics are
    summed from those, and only the run date's class periods are read.
    """
    dates = RunDates.one(run_date)
    rc = RunCalendar(inputs.calendar, dates, run_date)
    if base is None:
        base = daily_base(inputs, dates, as_of=as_of, states=states, run_calendar=rc)
    cutoffs = rc.cutoffs()
    with_days = attach_day_rates(base, inputs.history, inputs.calendar, run_date, cutoffs,
                                 year_start_bound)
    if period_totals is None:
        periods = period_metrics(inputs.periods, inputs.calendar, run_date, cutoffs, year_start_bound)
    else:
        periods = period_metrics_from_totals(period_totals, inputs.calendar, run_date, cutoffs)
    full = left_join_nonnull(with_days, periods, ["student_id"])
    return full.select(*schemas.HISTORY_COLUMNS)
