"""Class-period totals that are stored load by load.

Period rates need every row of the academic year, and each load brings only a
few new ones. So the rows of each load date are reduced once to counts per
student, school, school date and year label, and stored under their load date.
A daily load adds its own rows and sums the stored counts, one row for a
student's day in place of one for each class. A correction is stored under its
own load date and changes the rates of every later run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.classes import PERIOD_CLASSES, RATE_CLASSES, count_in_class
from rollbook.functions.dates import academic_year_of
from rollbook.operators.metrics import count_columns, rate_columns, with_cutoffs
from rollbook.plans.history import partition_names

LOAD_COLUMN = "as_of"
KEYS = ["student_id", "site_id", "school_date", "academic_year"]
COUNTS = ["n", *PERIOD_CLASSES]


def last_load(spark: SparkSession, table: str) -> dt.date | None:
    """The latest load date with stored totals."""
    loads = [name.split("=", 1)[1] for name in partition_names(spark, table) if name.startswith(f"{LOAD_COLUMN}=")]
    return max((dt.date.fromisoformat(load) for load in loads if load[0].isdigit()), default=None)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


def add_loads(periods: DataFrame, table: str) -> None:
    """Store the totals of all class-period rows loaded since the last call.

    The last stored load date is counted anew, as more of its rows may have
    arrived; its totals are replaced, so running this again changes nothing.
    """
    spark = periods.sparkSession
    last = last_load(spark, table)
    new = periods.where(F.col("student_id").isNotNull())
    new = new if last is None else new.where(F.col(LOAD_COLUMN) >= F.lit(last))
    totals = new.groupBy(LOAD_COLUMN, *KEYS).agg(
        F.count(F.lit(1)).alias("n"), *[count_in_class(name).alias(name) for name in PERIOD_CLASSES])
    (totals.repartitionByRange(LOAD_COLUMN, "student_id").sortWithinPartitions(LOAD_COLUMN, "student_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_COLUMN).parquet(table))


def period_metrics_from_totals(totals: DataFrame, calendar: DataFrame, run_date: dt.date,
                               cutoffs: DataFrame | None = None) -> DataFrame:
    """The 18 period columns of the daily snapshot, from stored totals instead of class-period rows."""
    on_day = F.col("school_date") == F.lit(run_date)
    in_year = F.coalesce(F.col("academic_year") == F.lit(academic_year_of(run_date)), F.lit(False))
    rows = totals.where((F.col("school_date") <= F.lit(run_date)) & (on_day | in_year))
    rows = with_cutoffs(rows, calendar, run_date, cutoffs)

    def sums(prefix, within, names):
        return [F.sum(F.when(within, F.col(name)).otherwise(0)).alias(f"{prefix}_{name}") for name in names]

    rated = ["n", *RATE_CLASSES]
    found = rows.groupBy("student_id").agg(
        *sums("d", on_day, COUNTS), *sums("y", in_year, rated), *sums("w", in_year & F.col("in_window"), rated),
        F.max(in_year & on_day).alias("year_on_day"))
    return found.where(F.col("d_n") > 0).select(
        "student_id", *count_columns("d"), *rate_columns("y", "ytd", F.col("year_on_day")),
        *rate_columns("w", "prior_5_school_days", F.col("year_on_day")))
