"""Absence reports and guarded loads on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from rollbook import schemas, work_area
from rollbook.operators import absence, enrolment
from rollbook.plans import history as hist
from rollbook.plans.backfill import load_ready_dates
from rollbook.plans.run import daily_attendance_run
from rollbook.sources.tables import load_inputs

MON, TUE, WED, THU = (dt.date(2024, 9, day) for day in (2, 3, 4, 5))
FEED = "state string, sis_student_id long, school_date date, value double, is_present boolean"


def _roster(spark, rows):
    return spark.createDataFrame(rows, "state string, student_id long, sis_student_id long, site_id long, school_date date")


def test_streaks_skip_unknown_days_and_end_with_the_year(spark):
    days = [(1, dt.date(2024, 6, 28), False), (1, dt.date(2024, 7, 1), False), (1, MON, None), (1, TUE, False),
            (1, TUE, False), (1, WED, True), (1, WED, False), (1, THU, False), (2, MON, False), (2, TUE, True), (None, MON, False)]
    rows = absence.absence_streaks(spark.createDataFrame(days, "student_id long, school_date date, is_present boolean")).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 2024, dt.date(2024, 6, 28), dt.date(2024, 6, 28), 1, False), (1, 2025, dt.date(2024, 7, 1), TUE, 2, False),
        (1, 2025, THU, THU, 1, True), (2, 2025, MON, MON, 1, False)]


def test_average_attendance_of_schools_and_state(spark):
    calendar = spark.createDataFrame([(7, MON, True), (7, TUE, True), (7, WED, False), (8, MON, True)],
                                     "site_id long, calendar_date date, is_school_day boolean")
    roster = _roster(spark, [("CA", 1, 11, 7, MON), ("CA", 1, 11, 7, MON), ("CA", 1, 12, 7, TUE), ("CA", 1, 11, 7, WED),
                             ("CA", 2, None, 8, MON), ("ca", 3, 13, 7, MON), ("CA", None, 11, 7, MON)])
    feed = spark.createDataFrame([("CA", 11, MON, 50.0, True), ("CA", 11, MON, 0.0, False), ("CA", 12, TUE, 100.0, True)], FEED)
    found = {r.site_id: (r.n_school_days, r.n_enrolled_days, r.n_without_value, r.days_attended, r.average_daily_attendance)
             for r in absence.average_daily_attendance(roster, calendar, feed, ["CA", "WA"]).collect()}
    assert found == {7: (2, 2, 0, 1.5, 0.75), 8: (1, 1, 1, 0.0, 0.0), None: (2, 3, 1, 1.5, 0.75)}


def test_contradictions_need_agreement_on_both_sides(spark):
    roster = _roster(spark, [("CA", s, 10 + s, 7, MON) for s in (1, 2, 3, 4)] + [("CA", 1, 11, 7, MON)])
    feed = spark.createDataFrame([("CA", 11, MON, 90.0, True), ("CA", 12, MON, 0.0, False), ("CA", 13, MON, 0.0, False),
                                  ("CA", 13, MON, 9.0, True), ("CA", 14, MON, 9.0, True)], FEED)
    periods = spark.createDataFrame([(1, MON, False), (1, MON, False), (1, MON, None), (2, MON, True), (3, MON, True),
                                     (4, MON, True), (4, MON, False)], "student_id long, school_date date, is_present boolean")
    rows = absence.feed_period_contradictions(roster, periods, feed).collect()
    assert sorted(tuple(r) for r in rows) == [("CA", 1, MON, True, 2), ("CA", 2, MON, False, 1)]


def test_audit_names_skipped_dates(spark):
    friday, saturday, sunday = (dt.date(2024, 9, day) for day in (6, 7, 8))
    terms = spark.createDataFrame([(2025, friday, saturday)], schemas.SCHOOL_TERMS)
    calendar = spark.createDataFrame([(7, friday, True)], "site_id long, calendar_date date, is_school_day boolean")
    roster = _roster(spark, [("CA", 1, 11, 7, friday), ("CA", 2, 12, 7, friday)])
    written = spark.createDataFrame([(1, 7, friday, True), (1, 7, friday, None)],
                                    "student_id long, site_id long, school_date date, is_present boolean")
    rows = absence.backfill_audit(written, roster, calendar, terms, friday, sunday, ["CA"]).orderBy("run_date").collect()
    assert [tuple(r)[2:] for r in rows] == [("loaded", 2, 2, 1, 1), ("weekend", 0, 0, 0, 0), ("outside_term", 0, 0, 0, 0)]


def test_dates_without_class_periods_keep_their_rows(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    early, late = dt.date(2024, 11, 13), dt.date(2024, 11, 14)
    inputs.periods = inputs.periods.where(F.col("as_of") <= F.lit(early))
    table = work_area(spark, "test-guard") + "/history"
    hist.create_history_table(spark, table, seed=inputs.history)
    stored = hist.read_history(spark, table).where(F.col("school_date") == F.lit(late))
    before = sorted(map(str, stored.collect()))
    outcome = daily_attendance_run(spark, inputs, table, late, wait_for_periods=True)
    assert not outcome.loaded and "no class periods yet" in outcome.reason
    assert late in load_ready_dates(spark, inputs, table, early, late)
    assert before and sorted(map(str, hist.read_history(spark, table).where(F.col("school_date") == F.lit(late)).collect())) == before


def test_skipped_classes_are_found_with_one_shuffle(spark):
    rows = [(1, MON, 1, True, False), (1, MON, 2, False, False), (1, MON, 3, False, True), (1, TUE, 2, False, False),
            (1, WED, 1, True, False), (1, WED, 2, True, False), (2, MON, 1, True, False), (None, MON, 2, False, False)]
    columns = "student_id long, school_date date, period_order long, is_present boolean, is_excused boolean"
    found = enrolment.skipped_classes(spark.createDataFrame(rows * 2, columns))
    assert [tuple(row) for row in found.collect()] == [(1, 2025, 2, 1, 1, MON)]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange ") == 1
