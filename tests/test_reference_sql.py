"""Every packaged job against its reference SQL, on the dirty table set and the smallest scale."""

import pytest

from rollbook import jobs
from rollbook.operators import quality_reference
from rollbook.plans import reference as plan_reference

from tests.compare import assert_same, duckdb_for

_SQL = {}
for _module in (plan_reference, quality_reference):
    _SQL.update({k[:-4].lower(): v for k, v in vars(_module).items() if k.endswith("_SQL")})

_JOBS = {name: getattr(jobs, name) for name in _SQL if hasattr(jobs, name)}

# Slower write-path jobs run on the smallest folder only.
_WRITES = {"daily_attendance_run", "reload_attendance_day", "publish_view", "replace_day",
           "append_rows", "delete_day"}


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duckdb_for(str(data_dir / name)) for name in ("odd", "sf0.001")}


@pytest.mark.parametrize("name", sorted(_JOBS))
def test_job_matches_reference_sql(spark, data_dir, connections, name):
    folders = ["sf0.001"] if name in _WRITES else ["odd", "sf0.001"]
    for folder in folders:
        df = _JOBS[name](spark, str(data_dir / folder))
        assert_same(df, connections[folder], _SQL[name], f"{name}@{folder}")


def test_every_reference_statement_has_a_job():
    assert set(_SQL) == set(_JOBS)
