"""Schema-checked Parquet readers for the attendance inputs.

Each reader checks that every file of a table has every declared column with the
declared type, and selects exactly the declared columns. A mismatch is an error:
a column of another type is never silently coerced, and one that a file lacks is
never silently read as NULL.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook import schemas
from rollbook.sources.footers import file_schemas


class SchemaMismatch(ValueError):
    """A table does not have the declared columns and types."""


def table_path(source: str, name: str) -> str:
    """Location of a named table inside a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def validate_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def validate_files(spark: SparkSession, files: list[str], declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every file of a table has the declared columns.

    Columns that stand in a file's path as partition values aren't in the file.
    The schema of a table with a single file is that file's, so it needs no further look.
    """
    if len(files) < 2:
        return
    for schema, example, number in file_schemas(spark, files):
        stored = T.StructType([field for field in declared.fields if f"/{field.name}=" not in example])
        validate_schema(schema, stored, f"{what}, {number} of {len(files)} files like {example}")


def read_table(spark: SparkSession, path: str, declared: T.StructType,
               what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` and return exactly the declared columns."""
    df = spark.read.parquet(path)
    validate_schema(df.schema, declared, what or path)
    validate_files(spark, df.inputFiles(), declared, what or path)
    return df.select(*declared.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def scan_school_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Per-site calendar: one row per site and date (copies may exist)."""
    return read_table(spark, path, schemas.SCHOOL_CALENDAR, "school_calendar")


def scan_school_terms(spark: SparkSession, path: str) -> DataFrame:
    """Inclusive date spans of each regular school year."""
    return read_table(spark, path, schemas.SCHOOL_TERMS, "school_terms")


def scan_enrolment_roster(spark: SparkSession, path: str) -> DataFrame:
    """Daily enrolment snapshots; state text is kept exactly as stored."""
    return read_table(spark, path, schemas.ENROLMENT_ROSTER, "enrolment_roster")


def scan_period_attendance(spark: SparkSession, path: str,
                           start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """Class-period rows, optionally limited to school dates in [start, end].

    The date bounds are plain comparisons on ``school_date`` so that they
    reach the Parquet scan as pushed filters (and prune date partitions).
    """
    df = read_table(spark, path, schemas.PERIOD_ATTENDANCE, "period_attendance")
    if start is not None:
        df = df.where(F.col("school_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("school_date") <= F.lit(end))
    return df


def scan_attendance_history(spark: SparkSession, path: str) -> DataFrame:
    """The twelve base columns of stored history; empty when nothing is stored yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schemas.HISTORY_BASE)
    return read_table(spark, path, schemas.HISTORY_BASE, "attendance_history")


@dataclass
class AttendanceInputs:
    """The inputs of a daily attendance load."""

    calendar: DataFrame
    terms: DataFrame
    roster: DataFrame
    periods: DataFrame
    feeds: dict[str, DataFrame]
    history: DataFrame

    def with_history(self, history: DataFrame) -> "AttendanceInputs":
        return replace(self, history=history)

    def with_periods(self, periods: DataFrame) -> "AttendanceInputs":
        return replace(self, periods=periods)


def load_inputs(spark: SparkSession, source: str) -> AttendanceInputs:
    """Read every input table from a source folder of ``<name>.parquet`` tables.

    The tables' footers are read and validated concurrently; no data is read
    until a query runs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from rollbook.functions.presence import STATE_FEEDS
    from rollbook.sources.feeds import read_feed

    readers = {
        "calendar": lambda: scan_school_calendar(spark, table_path(source, "school_calendar")),
        "terms": lambda: scan_school_terms(spark, table_path(source, "school_terms")),
        "roster": lambda: scan_enrolment_roster(spark, table_path(source, "enrolment_roster")),
        "periods": lambda: scan_period_attendance(spark, table_path(source, "period_attendance")),
        "history": lambda: scan_attendance_history(
            spark, table_path(source, "attendance_history")),
    }
    for code, feed in STATE_FEEDS.items():
        readers[f"feed:{code}"] = (
            lambda feed=feed: read_feed(spark, table_path(source, feed.table), feed))
    with ThreadPoolExecutor(max_workers=len(readers)) as pool:
        futures = {name: pool.submit(read) for name, read in readers.items()}
        frames = {name: future.result() for name, future in futures.items()}
    return AttendanceInputs(
        calendar=frames["calendar"],
        terms=frames["terms"],
        roster=frames["roster"],
        periods=frames["periods"],
        feeds={code: frames[f"feed:{code}"] for code in STATE_FEEDS},
        history=frames["history"],
    )
