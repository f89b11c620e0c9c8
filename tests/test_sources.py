"""Readers validate schemas instead of coercing."""

import datetime as dt

import pytest

from rollbook import schemas, work_area
from rollbook.sources import footers
from rollbook.sources.tables import SchemaMismatch, read_table, scan_attendance_history, scan_school_terms


def test_wrong_type_is_rejected(spark):
    path = work_area(spark, "bad-schema")
    spark.createDataFrame([(1, "2024-01-01", True, True, False)],
                          "site_id int, calendar_date string, is_school_day boolean, "
                          "is_ms_expeditions boolean, is_hs_expeditions boolean").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.SCHOOL_CALENDAR)


def test_missing_column_is_rejected(spark):
    path = work_area(spark, "missing-col")
    spark.createDataFrame([(1,)], "site_id long").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.SCHOOL_CALENDAR)


def test_missing_history_reads_as_empty(spark):
    df = scan_attendance_history(spark, work_area(spark, "nothing-here"))
    assert df.count() == 0 and df.schema == schemas.HISTORY_BASE


GOOD = "academic_year long, start_date date, end_date date"


@pytest.mark.parametrize("by_spark", [False, True])
@pytest.mark.parametrize(("other", "problem"), [
    ("academic_year long, start_date date", "missing column end_date"),
    ("academic_year int, start_date date, end_date date", "column academic_year is int, declared bigint"),
])
def test_one_bad_file_among_several_is_rejected(spark, monkeypatch, by_spark, other, problem):
    if by_spark:
        monkeypatch.setattr(footers, "_opens", lambda file: False)
    path = work_area(spark, "two-files")
    for columns in (GOOD, GOOD, other):
        spark.createDataFrame([], columns).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=f"school_terms.*: {problem}"):
        scan_school_terms(spark, path)


def test_files_that_differ_in_other_columns_are_read(spark):
    path = work_area(spark, "extra-column")
    for columns in (GOOD, f"note string, {GOOD}"):
        spark.createDataFrame([], columns).coalesce(1).write.mode("append").parquet(path)
    assert scan_school_terms(spark, path).schema == schemas.SCHOOL_TERMS


def test_partition_values_need_no_column_in_the_files(spark):
    path = work_area(spark, "partitioned") + "/history"
    row = (None, dt.date(2024, 9, 2), 1, 2, True, None, None, None, True, 2025, True, False)
    rows = spark.createDataFrame([row, (None, dt.date(2024, 9, 3), *row[2:])], schemas.HISTORY_BASE)
    rows.write.partitionBy("school_date").parquet(path)
    assert scan_attendance_history(spark, path).count() == 2
