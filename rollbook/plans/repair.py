"""Repairs of the history table after repeated loads and late corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import NULL_KEY_BUCKETS
from rollbook.plans import history as hist
from rollbook.plans.backfill import load_ready_dates
from rollbook.session import materialise, remove_made
from rollbook.sources.tables import AttendanceInputs


def split_surplus(rows: DataFrame) -> DataFrame:
    """The rows with a flag ``surplus``: older loads of a student's day at a school, and all repeats of a row but one.

    Repeats are counted before rows are compared, so a row that was loaded very
    often is no burden. Rows without a student or school have no older loads.
    """
    names = rows.columns
    distinct = rows.groupBy(*names).agg(F.count("*").alias("copies"))
    known = F.col("student_id").isNotNull() & F.col("site_id").isNotNull()
    apart = F.when(~known, F.pmod(F.xxhash64(*names), F.lit(NULL_KEY_BUCKETS))).otherwise(-1)
    latest = F.max("as_of").over(Window.partitionBy("student_id", "site_id", "school_date", "apart"))
    judged = distinct.withColumn("apart", apart).withColumn("old", known & (F.col("as_of") < latest))
    surplus = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda copy: F.col("old") | (copy > 1))
    return judged.select(*names, F.explode(surplus).alias("surplus"))


def repair_history(spark: SparkSession, table: str, surplus_table: str) -> int:
    """Keep each day row's latest load once in the history table; surplus rows go to a table of their own.

    Only dates with surplus rows are written again. Surplus rows are stored
    before the table changes, so none is lost if the repair stops in between; run
    it again then, with another surplus table. Returns the number of surplus rows.
    """
    made: list[str] = []
    try:
        judged = materialise(spark, split_surplus(hist.read_history(spark, table)), "repair", made)
        surplus = judged.where("surplus").drop("surplus")
        surplus.write.parquet(surplus_table)
        found = surplus.groupBy(hist.PARTITION_COLUMN).count().collect()  # one row for each date
        hist.replace_days(spark, judged.where("NOT surplus").drop("surplus"), table, [row[0] for row in found])
    finally:
        remove_made(spark, made)
    return sum(row["count"] for row in found)


def reload_corrected_days(spark: SparkSession, inputs: AttendanceInputs, table: str, load_date: dt.date,
                          last_run: dt.date, view_name: str = hist.LATEST_VIEW) -> dict[dt.date, list[int]]:
    """Reload every day that class periods landed since the last run can have changed.

    Periods with a load date before ``load_date`` have landed; those from
    ``last_run`` on are new. A correction also changes the rates of later days,
    so all days from the earliest new one to the day before ``load_date`` are
    loaded and stamped with that day. Returns the dates that keep their stored
    rows, with the schools whose periods they wait for.
    """
    landed = inputs.periods.where(F.col("as_of") < F.lit(load_date))
    first = landed.where(F.col("as_of") >= F.lit(last_run)).agg(F.min("school_date")).first()[0]
    if first is None:
        return {}
    day_before = load_date - dt.timedelta(days=1)
    waiting = load_ready_dates(spark, inputs.with_periods(landed), table, first, day_before, as_of=day_before)
    hist.publish_view(spark, table, view_name)
    return waiting
