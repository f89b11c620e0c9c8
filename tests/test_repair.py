"""Repairs of the history: surplus rows move out, corrected days are loaded again."""

import datetime as dt

from pyspark.sql import functions as F

from rollbook import work_area
from rollbook.plans import history as hist
from rollbook.plans.repair import reload_corrected_days, repair_history
from rollbook.plans.run import daily_attendance_run
from rollbook.sources.tables import load_inputs

from tests.compare import normalise


def stored(spark, path):
    return normalise(tuple(row) for row in hist.read_history(spark, path).collect())


def test_repair_loses_no_row_and_changes_nothing_the_second_time(spark, data_dir):
    area = work_area(spark, "test-repair")
    table = f"{area}/history"
    history = load_inputs(spark, str(data_dir / "odd")).history
    again = history.where("student_id % 3 = 0").withColumn("as_of", F.date_add("as_of", 5))
    hist.create_history_table(spark, table, seed=history.unionByName(again))
    before = stored(spark, table)
    moved = repair_history(spark, table, f"{area}/surplus")
    after = stored(spark, table)
    surplus = normalise(tuple(row) for row in spark.read.schema(hist.schemas.HISTORY).parquet(f"{area}/surplus").collect())
    assert after + surplus == before and max(after.values()) == 1 and surplus.total() == moved >= again.count()
    assert {row[1:4] for row in after} == {row[1:4] for row in before}
    assert repair_history(spark, table, f"{area}/none") == 0 and stored(spark, table) == after


def test_corrected_days_equal_loads_one_by_one(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    load_date, last_run, first = dt.date(2024, 11, 16), dt.date(2024, 11, 15), dt.date(2024, 11, 13)
    # Made up: no correction of an earlier day has landed since the last run.
    periods = inputs.periods.where((F.col("as_of") < F.lit(last_run)) | (F.col("school_date") >= F.lit(first)))
    inputs = inputs.with_periods(periods)
    area = work_area(spark, "test-corrections")
    for name in ("once", "daily"):
        hist.create_history_table(spark, f"{area}/{name}", seed=inputs.history)
    waiting = reload_corrected_days(spark, inputs, f"{area}/once", load_date, last_run, view_name="test_corrected")
    landed = inputs.with_periods(periods.where(F.col("as_of") < F.lit(load_date)))
    for day in (first, dt.date(2024, 11, 14), dt.date(2024, 11, 15)):
        outcome = daily_attendance_run(spark, landed, f"{area}/daily", day, as_of=dt.date(2024, 11, 15),
                                       view_name="test_daily", wait_for_periods=True)
        assert outcome.loaded == (day not in waiting)
    assert stored(spark, f"{area}/once") == stored(spark, f"{area}/daily")
    assert spark.table("test_corrected").count() == spark.table("test_daily").count() > 0
    nothing_new = reload_corrected_days(spark, inputs, f"{area}/once", dt.date(2026, 1, 1), dt.date(2025, 12, 1), view_name="test_corrected")
    assert nothing_new == {}
