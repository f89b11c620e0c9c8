"""Period metrics from stored totals equal those from all class-period rows."""

import datetime as dt

from pyspark.sql import functions as F

from rollbook import work_area
from rollbook.operators.metrics import period_metrics
from rollbook.plans import history as hist
from rollbook.plans.run import daily_attendance_run
from rollbook.plans.totals import add_loads, last_load, period_metrics_from_totals, read_totals
from rollbook.sources.tables import load_inputs

from tests.compare import normalise

RUN_DATE = dt.date(2024, 11, 18)


def rows(df):
    return normalise(tuple(row) for row in df.collect())


def test_each_load_adds_its_rows_and_corrections_change_rates(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    table, found = work_area(spark, "totals"), []
    for load in (dt.date(2024, 11, 11), RUN_DATE, dt.date(2024, 11, 25)):
        landed = inputs.periods.where(F.col("as_of") <= F.lit(load))
        # At first only half of the load date's rows have arrived.
        add_loads(landed.where((F.col("as_of") < F.lit(load)) | (F.col("student_id") % 2 == 0)), table)
        add_loads(landed, table)
        assert last_load(spark, table) == landed.agg(F.max("as_of")).first()[0]
        found.append(rows(period_metrics_from_totals(read_totals(spark, table), inputs.calendar, RUN_DATE)))
        assert found[-1] == rows(period_metrics(landed, inputs.calendar, RUN_DATE))
    assert found[1] != found[2]


def test_later_loads_read_only_new_rows(spark, data_dir):
    periods = load_inputs(spark, str(data_dir / "odd")).periods
    table = work_area(spark, "totals-again")
    add_loads(periods.where(F.col("as_of") < F.lit(RUN_DATE)), table)
    stored = rows(read_totals(spark, table).where(F.col("as_of") < F.lit(dt.date(2024, 11, 15))))
    add_loads(periods.where(F.col("as_of") >= F.lit(dt.date(2024, 11, 15))), table)  # all that it asks for
    add_loads(periods, table)
    assert rows(read_totals(spark, table).where(F.col("as_of") < F.lit(dt.date(2024, 11, 15)))) == stored
    whole = work_area(spark, "totals-whole")
    add_loads(periods, whole)
    assert rows(read_totals(spark, table)) == rows(read_totals(spark, whole))


def test_daily_loads_with_totals_write_the_same_rows(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    area = work_area(spark, "runs")
    for name, totals in (("plain", None), ("totals", f"{area}/period-totals")):
        hist.create_history_table(spark, f"{area}/{name}", seed=inputs.history)
        for day in (RUN_DATE, dt.date(2024, 11, 19)):
            assert daily_attendance_run(spark, inputs, f"{area}/{name}", day, as_of=day, view_name=f"view_{name}", wait_for_periods=False,
                                        period_totals=totals).loaded
    plain, stored = (rows(hist.read_history(spark, f"{area}/{name}").where(F.col("school_date") >= F.lit(RUN_DATE)))
                     for name in ("plain", "totals"))
    assert plain == stored
