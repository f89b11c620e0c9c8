"""History-table writes: create, replace, delete, append, rerun and the live view."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook import schemas, work_area
from rollbook.plans import history as hist
from rollbook.plans.site_dates import read_site_dates

D1, D2, D3 = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)


def _rows(spark, specs):
    """Made-up history rows: (school_date, student_id, site_id)."""
    base = [(d, d, sid, site, True, None, None, False, True, 2024, True, False)
            for d, sid, site in specs]
    return hist.with_null_metrics(spark.createDataFrame(base, schemas.HISTORY_BASE))


def _table(spark, specs):
    path = work_area(spark, "test-history") + "/h"
    hist.create_history_table(spark, path,
                              seed=_rows(spark, specs).select(*schemas.BASE_COLUMNS))
    return path


def _keys(spark, path):
    return sorted((r.school_date, r.student_id) for r in hist.read_history(spark, path).collect())


def test_first_run_creates_an_empty_table(spark):
    path = work_area(spark, "test-empty") + "/h"
    assert hist.create_history_table(spark, path)
    assert not hist.create_history_table(spark, path)
    assert hist.read_history(spark, path).count() == 0
    assert hist.read_history(spark, path).columns == schemas.HISTORY_COLUMNS
    hist.publish_view(spark, path, "empty_latest")
    assert spark.table("empty_latest").count() == 0
    hist.append_rows(_rows(spark, [(D1, 1, 2)]), path)
    assert [r.student_id for r in spark.newSession().table("empty_latest").collect()] == [1]
    hist.delete_days(spark, path, [D1])
    hist.publish_view(spark, path, "empty_latest")
    assert spark.table("empty_latest").count() == 0


def test_latest_rows_are_found_without_shuffling_the_history(spark):
    history = hist.read_history(spark, _table(spark, [(D1, 1, 2), (D2, 2, 2), (D2, 3, 1)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        latest = hist.latest_rows(history)
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r.student_id for r in latest.collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_replace_keeps_other_dates_and_empties_listed_dates_without_rows(spark):
    path = _table(spark, [(D1, 1, 2), (D2, 1, 2), (D2, 2, 2), (D3, 3, 3)])
    new = _rows(spark, [(D2, 7, 2), (D2, 7, 2)])
    hist.replace_days(spark, new, path, [D2, D3])
    assert _keys(spark, path) == [(D1, 1), (D2, 7), (D2, 7)]


def test_replace_from_rows_derived_from_the_table_itself(spark):
    path = _table(spark, [(D1, 1, 2), (D2, 2, 2)])
    current = hist.read_history(spark, path)
    derived = current.where(F.col("school_date") == D1).withColumn("school_date", F.lit(D2))
    hist.replace_days(spark, derived, path, [D2])
    assert _keys(spark, path) == [(D1, 1), (D2, 1)]


def test_rerunning_a_replace_never_duplicates(spark):
    path = _table(spark, [(D1, 1, 2)])
    new = _rows(spark, [(D2, 5, 2)])
    hist.replace_days(spark, new, path, [D2])
    hist.replace_days(spark, new, path, [D2])
    assert _keys(spark, path) == [(D1, 1), (D2, 5)]


def test_delete_and_append(spark):
    path = _table(spark, [(D1, 1, 2), (D1, 1, 2), (D2, 2, 2)])
    hist.delete_days(spark, path, [D1, D3])
    assert _keys(spark, path) == [(D2, 2)]
    hist.append_rows(_rows(spark, [(D2, 2, 2)]), path)
    assert _keys(spark, path) == [(D2, 2), (D2, 2)]


def test_view_reflects_the_table_when_read(spark):
    path = _table(spark, [(D1, 1, 1), (D1, 2, 2), (D2, 3, 2), (D1, 4, None)])
    hist.publish_view(spark, path, "test_latest")
    assert sorted(r.student_id for r in spark.table("test_latest").collect()) == [3]
    hist.append_rows(_rows(spark, [(D3, 9, 2), (D3, 8, 5)]), path)
    assert sorted(r.student_id for r in spark.table("test_latest").collect()) == [8, 9]


def test_view_opens_only_files_of_latest_dates(spark):
    path = _table(spark, [(D1, 1, 2), (D2, 2, 2), (D2, 3, 1), (D3, 4, 1)])
    hist.publish_view(spark, path, "test_pruned")
    plan = spark.table("test_pruned")._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    assert [r.student_id for r in spark.table("test_pruned").collect()] == [2]
    hist.delete_days(spark, path, [D2])
    assert [r.student_id for r in spark.table("test_pruned").collect()] == [1]
    hist.replace_days(spark, _rows(spark, [(D3, 8, 3)]), path, [D1, D3])
    assert [r.student_id for r in spark.table("test_pruned").collect()] == [8]


def test_notes_of_schools_follow_every_write(spark):
    path = _table(spark, [(D1, 1, 2), (D2, 2, 2), (D2, 3, None)])

    def agree():
        noted = {(r.school_date, r.site_id) for r in read_site_dates(spark, path).collect()}
        stored = {(r.school_date, r.site_id) for r in hist.read_history(spark, path).collect() if r.site_id is not None}
        return noted == stored

    assert agree()
    april = dt.date(2024, 4, 1)
    hist.append_rows(_rows(spark, [(D2, 4, 5), (april, 4, 5)]), path)
    assert agree()
    hist.replace_days(spark, _rows(spark, [(D2, 4, 6)]), path, [D1, D2])
    assert agree()
    hist.delete_days(spark, path, [april])
    assert agree() and hist.read_history(spark, path).count() == 1


@pytest.mark.parametrize("step", ["_write_staged", "_empty_days", "_write_partitions", "note_sites"])
def test_a_reload_that_fails_at_any_step_shows_all_its_dates_or_none(spark, monkeypatch, step):
    path = _table(spark, [(D1, 1, 2), (D2, 1, 2), (D3, 3, 3)])
    old, new = _keys(spark, path), [(D2, 7), (D3, 3)]
    rows = _rows(spark, [(D2, 7, 2), (D3, 8, 2)])

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(hist, step, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            hist.replace_days(spark, rows, path, [D1, D2])
    assert _keys(spark, path) == (old if step == "_write_staged" else new)
    # The next write finishes the reload first, so it lands in the table's own files, which the view reads.
    hist.append_rows(_rows(spark, [(D1, 5, 2)]), path)
    expected = sorted([*(old if step == "_write_staged" else new), (D1, 5)])
    assert _keys(spark, path) == expected
    assert sorted((r.school_date, r.student_id) for r in spark.read.schema(schemas.HISTORY).parquet(path).collect()) == expected


def test_a_reload_can_use_rows_of_an_unfinished_one(spark, monkeypatch):
    path = _table(spark, [(D1, 1, 2), (D2, 1, 2)])

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(hist, "_write_partitions", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            hist.replace_days(spark, _rows(spark, [(D1, 4, 2), (D2, 5, 2)]), path, [D1, D2])
    doubled = hist.read_history(spark, path).withColumn("student_id", F.col("student_id") * 10)
    hist.replace_days(spark, doubled, path, [D2])
    assert _keys(spark, path) == [(D1, 4), (D2, 50)]
