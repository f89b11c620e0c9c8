"""A small hand-built school network with results worked out by hand.

Run date 2024-01-16 (academic year 2024). Four sites; site 3 is closed on the
run date; student 13 is at site 3, student 14 at the hidden site 1, and
student 15 moved from site 2 to site 4. All names and values are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rollbook import schemas
from rollbook.sources.tables import AttendanceInputs

RUN_DATE = dt.date(2024, 1, 16)
T, F, N = True, False, None


def jan(day: int) -> dt.date:
    return dt.date(2024, 1, day)


SCHOOL_DAYS = {
    1: [8, 9, 10, 11, 12, 16],
    2: [8, 9, 10, 11, 12, 16],
    3: [8, 9, 10, 11, 12],
    4: [8, 9, 10, 11, 16],
}

# student: (site, state, school_type, feed date text, feed value)
ROSTER = {
    10: (2, "CA", "middle_school", "2024-01-16", 25.0),
    11: (2, "CA", None, "n/a", 100.0),
    12: (4, "WA", "high_school", "2024-01-16 00:00:00", 0.25),
    13: (3, "CA", "high_school", "2024-01-16", 100.0),
    14: (1, "CA", "high_school", "2024-01-16", 0.0),
    15: (4, "WA", "high_school", "2024-01-16", 0.5),
}

# student: [(date, site, academic_year, is_present, is_tardy)]
HISTORY = {
    10: [(dt.date(2023, 5, 1), 2, 2023, F, F), (jan(8), 2, 2024, F, F), (jan(9), 2, 2024, T, T),
         (jan(10), 2, 2024, T, F), (jan(11), 2, 2024, T, F), (jan(12), 2, 2024, F, T)],
    11: [(jan(12), 2, 2024, T, F)],
    12: [(jan(8), 4, 2024, T, F), (jan(11), 4, 2024, T, T)],
    13: [(jan(12), 3, 2024, T, F)],
    15: [(jan(8), 2, 2024, F, F), (jan(12), 2, 2024, T, F)],
}

# (student, site, day, period, present, tardy, excused, unreconciled)
PERIODS = [
    (10, 2, 8, 1, F, F, T, F),
    (10, 2, 16, 1, T, T, N, F),
    (10, 2, 16, 2, T, N, N, F),
    (10, 2, 16, 3, F, F, N, T),
    (10, 2, 16, 4, F, F, F, F),
    (11, 2, 12, 1, T, F, N, F),
    (12, 4, 8, 1, T, F, N, F),
    (12, 4, 16, 1, F, T, T, F),
    (12, 4, 16, 2, N, N, N, F),
]

# student: (is_present, is_tardy, is_expeditions, 8 counts, 2 day ytd, 2 day trailing,
#           5 period ytd, 5 period trailing); None stands for all NULL.
EXPECTED = {
    10: (T, T, T, [4, 2, 1, 1, 2, 1, 0, 1], [66.7, 33.3], [80.0, 40.0],
         [40.0, 20.0, 60.0, 20.0, 20.0], [50.0, 25.0, 50.0, 0.0, 25.0]),
    11: (N, N, F, None, [50.0, 0.0], [50.0, 0.0], None, None),
    12: (F, T, F, [2, 0, 0, 0, 1, 0, 1, 0], [66.7, 33.3], [66.7, 33.3],
         [33.3, 0.0, 33.3, 33.3, 0.0], [33.3, 0.0, 33.3, 33.3, 0.0]),
    14: (F, N, F, None, [0.0, 0.0], [0.0, 0.0], None, None),
    15: (T, N, F, None, [66.7, 0.0], [100.0, 0.0], None, None),
}


def golden_inputs(spark: SparkSession) -> AttendanceInputs:
    calendar = []
    for site, days in SCHOOL_DAYS.items():
        for day in range(8, 17):
            calendar.append((site, jan(day), day in days, T if day == 16 else F, F))
    roster, ca, wa = [], [], []
    for sid, (site, state, kind, text, value) in ROSTER.items():
        roster.append((sid, sid + 1000, site, state, RUN_DATE, kind, T, 2024, T))
        (ca if state == "CA" else wa).append((sid + 1000, text, value))
    history = []
    for sid, rows in HISTORY.items():
        for day, site, year, present, tardy in rows:
            history.append((day, day, sid, site, present, N, N, tardy, T, year, T, F))
    periods = [(jan(d), jan(d), sid, site, order, 2024, p, t, e, u)
               for sid, site, d, order, p, t, e, u in PERIODS]
    terms = [(2024, dt.date(2023, 8, 21), dt.date(2024, 6, 12))]
    return AttendanceInputs(
        calendar=spark.createDataFrame(calendar, schemas.SCHOOL_CALENDAR),
        terms=spark.createDataFrame(terms, schemas.SCHOOL_TERMS),
        roster=spark.createDataFrame(roster, schemas.ENROLMENT_ROSTER),
        periods=spark.createDataFrame(periods, schemas.PERIOD_ATTENDANCE),
        feeds={"CA": spark.createDataFrame(ca, schemas.SIS_CA_ATTENDANCE),
               "WA": spark.createDataFrame(wa, schemas.SIS_WA_ATTENDANCE)},
        history=spark.createDataFrame(history, schemas.HISTORY_BASE),
    )
