"""A small table of which schools have rows on which dates, kept beside the history.

Readers of the latest day need each school's latest date. Every write of the
history notes the schools of the dates it touched, so that date comes from a few
rows for each school and month, and only the files of the latest dates are
opened. The notes lie inside the table's folder under a name that Spark skips
when it reads the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOTED = "month string, school_date date, site_id bigint"


def notes_path(table: str) -> str:
    return f"{table}/_site_dates"


def _months(dates: list[dt.date]) -> list[str]:
    return sorted({f"{day:%Y-%m}" for day in dates})


def read_site_dates(spark: SparkSession, table: str) -> DataFrame:
    """Rows (month, school_date, site_id), one for each school and date with rows."""
    return spark.read.schema(NOTED).parquet(notes_path(table)).where("site_id IS NOT NULL")


def note_sites(rows: DataFrame, table: str, dates: list[dt.date], keep: bool = False) -> None:
    """Note the schools of ``rows`` for the given dates, in place of those noted before or, with ``keep``, beside them.

    Months are rewritten as a whole. Each has one row without a school, so that a
    month that has lost all its rows is replaced as well.
    """
    spark = rows.sparkSession
    day, months = F.col("school_date"), _months(dates)
    found = rows.where(day.isin(dates)).select(F.date_format(day, "yyyy-MM").alias("month"), "school_date", "site_id")
    marks = spark.createDataFrame([(month, None, None) for month in months], NOTED)
    found = found.where("site_id IS NOT NULL").unionByName(marks)
    if notes_exist(spark, table):
        stored = read_site_dates(spark, table).where(F.col("month").isin(months))
        found = found.unionByName(stored if keep else stored.where(~day.isin(dates)))
    # New files replace a month's old ones only after all have been written, so the old ones can be read until then.
    # Each month's few rows go to one task; with coalesce, that task would also compare the rows of all dates.
    (found.distinct().repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(notes_path(table)))


def notes_exist(spark: SparkSession, table: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(notes_path(table))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
