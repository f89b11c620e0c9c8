"""The daily snapshot, run and view on a hand-computed case."""

from pyspark.sql import functions as F

from rollbook import schemas, work_area
from rollbook.plans import history as hist
from rollbook.plans.backfill import attendance_for_dates
from rollbook.plans.run import daily_attendance_run
from rollbook.plans.snapshot import daily_attendance

from tests.golden import EXPECTED, RUN_DATE, golden_inputs


def _metric_tuple(row):
    counts = [row[c] for c in schemas.PERIOD_COUNT_COLUMNS]
    return (
        row.is_present, row.is_tardy, row.is_expeditions,
        None if all(c is None for c in counts) else counts,
        [row[c] for c in schemas.DAY_RATE_YTD_COLUMNS],
        [row[c] for c in schemas.DAY_RATE_TRAILING_COLUMNS],
        None if row.pct_periods_present_ytd is None
        else [row[c] for c in schemas.PERIOD_RATE_YTD_COLUMNS],
        None if row.pct_periods_present_prior_5_school_days is None
        else [row[c] for c in schemas.PERIOD_RATE_TRAILING_COLUMNS],
    )


def test_snapshot_matches_hand_computed_values(spark):
    rows = daily_attendance(golden_inputs(spark), RUN_DATE).collect()
    got = {r.student_id: _metric_tuple(r) for r in rows}
    assert len(rows) == len(EXPECTED)
    assert got == EXPECTED
    assert all(r.as_of == RUN_DATE and r.school_date == RUN_DATE for r in rows)


def test_set_based_form_gives_the_same_snapshot(spark):
    inputs = golden_inputs(spark)
    frame = spark.createDataFrame([(RUN_DATE,)], "run_date date")
    rows = attendance_for_dates(inputs, frame, RUN_DATE, RUN_DATE).collect()
    assert {r.student_id: _metric_tuple(r) for r in rows} == EXPECTED


def test_run_replaces_the_day_and_publishes_the_view(spark):
    inputs = golden_inputs(spark)
    table = work_area(spark, "golden") + "/history"
    hist.create_history_table(spark, table, seed=inputs.history)
    outcome = daily_attendance_run(spark, inputs, table, RUN_DATE, as_of=RUN_DATE, wait_for_periods=False,
                                   view_name="golden_latest")
    assert outcome.loaded
    latest = {(r.student_id, r.school_date.day) for r in spark.table("golden_latest").collect()}
    assert latest == {(10, 16), (11, 16), (12, 16), (15, 16), (13, 12)}
    # Rerunning must not duplicate the day.
    daily_attendance_run(spark, inputs, table, RUN_DATE, as_of=RUN_DATE, wait_for_periods=False, view_name="golden_latest")
    day = hist.read_history(spark, table).where(F.col("school_date") == RUN_DATE)
    assert day.count() == len(EXPECTED)


def test_run_skips_weekends(spark):
    import datetime as dt
    inputs = golden_inputs(spark)
    table = work_area(spark, "golden-weekend") + "/history"
    outcome = daily_attendance_run(spark, inputs, table, dt.date(2024, 1, 13))
    assert not outcome.loaded
    assert not hist.table_exists(spark, table)
