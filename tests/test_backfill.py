"""The set-based backfill equals loading the dates one by one, and resumes cleanly."""

import datetime as dt

from rollbook import work_area
from rollbook.operators.dates import date_table
from rollbook.plans import backfill as plan
from rollbook.plans import history as hist
from rollbook.plans.backfill import backfill, completed_dates
from rollbook.plans.run import daily_attendance_run
from rollbook.session import ALL_JOIN_KEYS, setting
from rollbook.sources.tables import load_inputs

from tests.compare import normalise

START, END = dt.date(2024, 11, 13), dt.date(2024, 11, 21)


def _seeded(spark, inputs, label):
    path = work_area(spark, label) + "/h"
    hist.create_history_table(spark, path, seed=inputs.history)
    return path


def _all(spark, path):
    return normalise(tuple(r) for r in hist.read_history(spark, path).collect())


def test_backfill_equals_date_by_date_replay(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    once = _seeded(spark, inputs, "bf-once")
    backfill(spark, inputs, once, START, END, view_name=None)
    replay = _seeded(spark, inputs, "bf-replay")
    day = START
    while day <= END:
        daily_attendance_run(spark, inputs, replay, day, as_of=day, view_name="replay_latest", wait_for_periods=False)
        day += dt.timedelta(days=1)
    assert _all(spark, once) == _all(spark, replay)


def test_stopped_backfill_resumes_to_the_same_table(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "sf0.001"))
    whole = _seeded(spark, inputs, "bf-whole")
    backfill(spark, inputs, whole, START, END, view_name=None)

    class Stop(Exception):
        pass

    def stop(chunk):
        raise Stop()

    resumed = _seeded(spark, inputs, "bf-resumed")
    try:
        backfill(spark, inputs, resumed, START, END, dates_per_write=2, view_name=None,
                 on_written=stop)
    except Stop:
        pass
    assert len(completed_dates(spark, resumed, START, END)) == 2
    written = backfill(spark, inputs, resumed, START, END, dates_per_write=2, view_name=None)
    assert len(written) == 5
    assert _all(spark, resumed) == _all(spark, whole)
    # A finished job leaves no pending progress, so the same range can be loaded again.
    assert completed_dates(spark, resumed, START, END) == set()


def test_class_periods_are_summed_once_for_all_chunks(spark, data_dir, monkeypatch):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    summed, whole = [], plan._running_totals

    def totals(readings, measures, *changes):
        summed.append(measures[0])
        return whole(readings, measures, *changes)

    monkeypatch.setattr(plan, "_running_totals", totals)
    written = backfill(spark, inputs, _seeded(spark, inputs, "bf-chunks"), START, END, dates_per_write=4, view_name=None)
    assert len(written) == 7
    assert sorted(summed) == ["dy_n", "dy_n", "py_n"]


def test_sums_and_joins_by_student_share_their_shuffles(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    with setting(spark, ALL_JOIN_KEYS, "false"), setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        rows = plan.attendance_for_dates(inputs, date_table(spark, [START, END]), START, END)
        text = rows._jdf.queryExecution().executedPlan().toString()
    # First periods and the roster (3), period counts (1), and all days and periods of a student (2).
    assert text.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(student_id") <= 6
