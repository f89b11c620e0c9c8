"""Day-level attendance rows: one per enrolled student at a school in session.

For each run date the roster of the fed states is paired with the schools in
session, the state feed's presence for that day and the tardy flag of the
student's first period at any open school. Identical rows collapse within a
state; rows that disagree (for instance two feed values) all survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.functions.dates import as_of_date
from rollbook.functions.presence import STATE_FEEDS
from rollbook.functions.rates import conditional_value
from rollbook.operators.calendar import RunCalendar
from rollbook.operators.dates import RunDates
from rollbook.operators.joins import left_join_nonnull
from rollbook.sources.feeds import ingest_sis_feeds
from rollbook.sources.tables import AttendanceInputs

FED_STATES = tuple(STATE_FEEDS)
ROSTER_COLUMNS = schemas.ENROLMENT_ROSTER.fieldNames()


def roster_on_day(roster: DataFrame, dates: RunDates,
                  states: tuple[str, ...] = FED_STATES) -> DataFrame:
    """Roster rows of the run dates whose state is exactly one of ``states``."""
    return dates.restrict(roster, "school_date").where(F.col("state").isin(list(states)))


def sis_on_day(feeds: dict[str, DataFrame], dates: RunDates) -> DataFrame:
    """Feed rows whose text date reads as a run date, with presence applied.

    Columns: state, sis_student_id, school_date, value, is_present.
    """
    narrowed = {state: dates.restrict_text(raw, "_calendardate") for state, raw in feeds.items()}
    typed = ingest_sis_feeds(narrowed)
    return (dates.restrict(typed, "school_date")
            .select("state", "sis_student_id", "school_date", "value", "is_present"))


def first_period_attendance(periods: DataFrame, calendar: DataFrame, dates: RunDates,
                            run_calendar: RunCalendar | None = None) -> DataFrame:
    """First-period rows of the run dates at sites in session (repeats kept)."""
    rc = run_calendar or RunCalendar(calendar, dates)
    firsts = dates.restrict(periods, "school_date").where(F.col("period_order") == 1)
    return firsts.join(rc.open_sites(), ["site_id", "school_date"], "left_semi")


def enrolled_in_session(roster: DataFrame, calendar: DataFrame, dates: RunDates,
                        states: tuple[str, ...] = FED_STATES,
                        run_calendar: RunCalendar | None = None) -> DataFrame:
    """Roster rows paired with every in-session calendar row of their site and date."""
    rc = run_calendar or RunCalendar(calendar, dates)
    return (roster_on_day(roster, dates, states)
            .join(rc.sessions(), ["site_id", "school_date"], "inner")
            .select(*ROSTER_COLUMNS, "is_ms_expeditions", "is_hs_expeditions"))


def sites_without_periods(inputs: AttendanceInputs, dates: RunDates,
                          states: tuple[str, ...] = FED_STATES) -> DataFrame:
    """Distinct (site_id, school_date) with enrolled students in session but no class-period row."""
    enrolled = _enrolled_once(inputs.roster, inputs.calendar, dates, states).select("site_id", "school_date").distinct()
    landed = dates.restrict(inputs.periods, "school_date").select("site_id", "school_date").distinct()
    return enrolled.join(landed, ["site_id", "school_date"], "left_anti")


def _enrolled_once(roster: DataFrame, calendar: DataFrame, dates: RunDates,
                   states: tuple[str, ...]) -> DataFrame:
    sites = RunCalendar(calendar, dates).open_sites()
    return roster_on_day(roster, dates, states).join(sites, ["site_id", "school_date"],
                                                     "left_semi")


def attach_sis(roster: DataFrame, calendar: DataFrame, feeds: dict[str, DataFrame],
               dates: RunDates, states: tuple[str, ...] = FED_STATES) -> DataFrame:
    """Each enrolled roster row with every matching feed row of its state and day.

    Columns: student_id, sis_student_id, site_id, state, value, is_present;
    a roster row without a feed row gets one row with NULL value.
    """
    enrolled = _enrolled_once(roster, calendar, dates, states)
    sis = (sis_on_day(feeds, dates)
           .select("state", "sis_student_id", "school_date", "value", "is_present"))
    joined = left_join_nonnull(enrolled, sis, ["state", "sis_student_id", "school_date"])
    return joined.select("student_id", "sis_student_id", "site_id", "state", "value",
                         "is_present")


def attach_first_period(roster: DataFrame, calendar: DataFrame, periods: DataFrame,
                        dates: RunDates, states: tuple[str, ...] = FED_STATES) -> DataFrame:
    """Each enrolled roster row with the first-period rows of its student at any open site.

    Columns: student_id, site_id, period_site_id, is_tardy.
    """
    enrolled = _enrolled_once(roster, calendar, dates, states)
    firsts = (first_period_attendance(periods, calendar, dates)
              .select("student_id", "school_date",
                      F.col("site_id").alias("period_site_id"), "is_tardy"))
    joined = left_join_nonnull(enrolled, firsts, ["student_id", "school_date"])
    return joined.select("student_id", "site_id", "period_site_id", "is_tardy")


def _as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.col("school_date")
    return as_of_date(None if as_of == "yesterday" else as_of)


def daily_base(inputs: AttendanceInputs, dates: RunDates,
               as_of: dt.date | str | None = None,
               states: tuple[str, ...] = FED_STATES,
               run_calendar: RunCalendar | None = None) -> DataFrame:
    """The twelve day-level columns, plus ``state``, for every run date.

    ``as_of`` is the load date stamped on the rows: a date, ``"yesterday"``
    for the wall-clock load date, or None for the run date itself.

    The right side of the two left joins is reduced first to the distinct values
    the output uses (presence per feed student and day, tardy flag per
    student and day), so a student with many repeated feed or period rows
    adds at most three variants per side instead of all pairs; the final
    DISTINCT makes the result identical to pairing every row.
    """
    rc = run_calendar or RunCalendar(inputs.calendar, dates)
    enrolled = enrolled_in_session(inputs.roster, inputs.calendar, dates, states, rc)
    expeditions = conditional_value(F.col("school_type") == "middle_school",
                                    F.col("is_ms_expeditions"), F.col("is_hs_expeditions"))
    students = enrolled.select(
        "student_id", "sis_student_id", "site_id", "state", "school_date",
        "include_student", "academic_year", "is_regular_year",
        expeditions.alias("is_expeditions"))

    presence = (sis_on_day(inputs.feeds, dates)
                .select("state", "sis_student_id", "school_date", "is_present").distinct())
    tardy = (first_period_attendance(inputs.periods, inputs.calendar, dates, rc)
             .select("student_id", "school_date", "is_tardy").distinct())

    null_bool = F.lit(None).cast("boolean")
    # Only columns of the result, so that equal rows also have an equal spread.
    with_presence = left_join_nonnull(students, presence, ["state", "sis_student_id", "school_date"]).drop("sis_student_id")
    with_tardy = left_join_nonnull(with_presence, tardy, ["student_id", "school_date"], keep_spread=True).distinct()
    return with_tardy.select(
        _as_of_column(as_of).alias("as_of"),
        "school_date",
        "student_id",
        "site_id",
        "is_present",
        null_bool.alias("is_unreconciled_absence"),
        null_bool.alias("is_excused"),
        "is_tardy",
        "include_student",
        "academic_year",
        "is_regular_year",
        "is_expeditions",
        "state",
    )
