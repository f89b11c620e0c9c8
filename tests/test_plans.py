"""Physical plans: no Python evaluation, no cartesian products, filters reach the scans."""

from rollbook import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_stays_in_the_jvm(spark, data_dir):
    plan = _plan(jobs.daily_attendance(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(school_date), EqualTo(school_date,2024-11-18)" in plan
    assert "StringStartsWith(_calendardate,2024-11-18)" in plan


def test_period_scan_is_pruned_to_needed_columns(spark, data_dir):
    plan = _plan(jobs.period_counts_today(spark, str(data_dir / "sf0.001")))
    assert "as_of" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_year_bound_prunes_the_scans_and_keeps_the_result(spark, data_dir):
    import datetime as dt

    from rollbook.plans.snapshot import daily_attendance
    from rollbook.sources.tables import load_inputs

    from tests.compare import normalise

    inputs = load_inputs(spark, str(data_dir / "sf0.001"))
    day = dt.date(2024, 11, 18)
    bounded = daily_attendance(inputs, day, year_start_bound=True)
    optimized = bounded._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 2024-07-01" in optimized
    assert normalise(tuple(r) for r in bounded.collect()) == normalise(
        tuple(r) for r in daily_attendance(inputs, day).collect())
