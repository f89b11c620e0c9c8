"""Declared schemas of the input tables and of the attendance history table.

Every column is nullable. Readers validate files against these schemas and
reject mismatches instead of coercing them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_DATE = T.DateType()
_BOOL = T.BooleanType()
_STR = T.StringType()
_DOUBLE = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHOOL_CALENDAR = _struct(
    ("site_id", _LONG),
    ("calendar_date", _DATE),
    ("is_school_day", _BOOL),
    ("is_ms_expeditions", _BOOL),
    ("is_hs_expeditions", _BOOL),
)

SCHOOL_TERMS = _struct(
    ("academic_year", _LONG),
    ("start_date", _DATE),
    ("end_date", _DATE),
)

ENROLMENT_ROSTER = _struct(
    ("student_id", _LONG),
    ("sis_student_id", _LONG),
    ("site_id", _LONG),
    ("state", _STR),
    ("school_date", _DATE),
    ("school_type", _STR),
    ("include_student", _BOOL),
    ("academic_year", _LONG),
    ("is_regular_year", _BOOL),
)

PERIOD_ATTENDANCE = _struct(
    ("as_of", _DATE),
    ("school_date", _DATE),
    ("student_id", _LONG),
    ("site_id", _LONG),
    ("period_order", _LONG),
    ("academic_year", _LONG),
    ("is_present", _BOOL),
    ("is_tardy", _BOOL),
    ("is_excused", _BOOL),
    ("is_unreconciled_absence", _BOOL),
)

SIS_CA_ATTENDANCE = _struct(
    ("_studentid", _LONG),
    ("_calendardate", _STR),
    ("_pctdayposattpct", _DOUBLE),
)

SIS_WA_ATTENDANCE = _struct(
    ("_studentid", _LONG),
    ("_calendardate", _STR),
    ("_attendancevalue", _DOUBLE),
)

# The twelve day-level columns stored for every student and school day.
HISTORY_BASE = _struct(
    ("as_of", _DATE),
    ("school_date", _DATE),
    ("student_id", _LONG),
    ("site_id", _LONG),
    ("is_present", _BOOL),
    ("is_unreconciled_absence", _BOOL),
    ("is_excused", _BOOL),
    ("is_tardy", _BOOL),
    ("include_student", _BOOL),
    ("academic_year", _LONG),
    ("is_regular_year", _BOOL),
    ("is_expeditions", _BOOL),
)

BASE_COLUMNS = HISTORY_BASE.fieldNames()

# Period classes counted for the run date, in output order.
PERIOD_COUNT_COLUMNS = [
    "num_periods_today",
    "num_periods_present_today",
    "num_periods_present_tardy_today",
    "num_periods_present_not_tardy_today",
    "num_periods_absent_today",
    "num_periods_absent_unreconciled_today",
    "num_periods_absent_excused_today",
    "num_periods_absent_unexcused_today",
]

DAY_RATE_YTD_COLUMNS = ["pct_days_present_ytd", "pct_days_tardy_ytd"]
DAY_RATE_TRAILING_COLUMNS = [
    "pct_days_present_prior_5_school_days",
    "pct_days_tardy_prior_5_school_days",
]

# The five period classes that get a rate, in output order.
RATE_CLASSES = ["present", "present_tardy", "absent", "absent_excused", "absent_unexcused"]
PERIOD_RATE_YTD_COLUMNS = [f"pct_periods_{c}_ytd" for c in RATE_CLASSES]
PERIOD_RATE_TRAILING_COLUMNS = [f"pct_periods_{c}_prior_5_school_days" for c in RATE_CLASSES]

METRIC_COLUMNS = (
    PERIOD_COUNT_COLUMNS
    + DAY_RATE_YTD_COLUMNS
    + DAY_RATE_TRAILING_COLUMNS
    + PERIOD_RATE_YTD_COLUMNS
    + PERIOD_RATE_TRAILING_COLUMNS
)

HISTORY = T.StructType(
    list(HISTORY_BASE.fields)
    + [T.StructField(c, _LONG, True) for c in PERIOD_COUNT_COLUMNS]
    + [
        T.StructField(c, _DOUBLE, True)
        for c in DAY_RATE_YTD_COLUMNS
        + DAY_RATE_TRAILING_COLUMNS
        + PERIOD_RATE_YTD_COLUMNS
        + PERIOD_RATE_TRAILING_COLUMNS
    ]
)

HISTORY_COLUMNS = HISTORY.fieldNames()

# Input tables by name, as they are laid out in a source folder.
INPUT_TABLES = {
    "school_calendar": SCHOOL_CALENDAR,
    "school_terms": SCHOOL_TERMS,
    "enrolment_roster": ENROLMENT_ROSTER,
    "period_attendance": PERIOD_ATTENDANCE,
    "sis_ca_attendance": SIS_CA_ATTENDANCE,
    "sis_wa_attendance": SIS_WA_ATTENDANCE,
    "attendance_history": HISTORY_BASE,
}
