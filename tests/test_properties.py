"""Laws the snapshot must satisfy on any input, and independence from partitioning."""

from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.schemas import METRIC_COLUMNS

from tests.compare import normalise


def test_count_laws_and_rate_bounds(spark, data_dir):
    df = jobs.daily_attendance(spark, str(data_dir / "odd"))
    c = F.col
    broken = df.where(
        (c("num_periods_present_today")
         != c("num_periods_present_tardy_today") + c("num_periods_present_not_tardy_today"))
        | (c("num_periods_present_today") + c("num_periods_absent_today") > c("num_periods_today"))
        | (c("num_periods_absent_excused_today") + c("num_periods_absent_unexcused_today")
           > c("num_periods_absent_today"))
        | (c("pct_days_tardy_ytd") > c("pct_days_present_ytd"))
        | (c("pct_periods_present_tardy_ytd") > c("pct_periods_present_ytd")))
    assert broken.count() == 0
    rates = [m for m in METRIC_COLUMNS if m.startswith("pct_")]
    out_of_range = df.where((F.greatest(*[c(r) for r in rates]) > 100)
                            | (F.least(*[c(r) for r in rates]) < 0))
    assert out_of_range.count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    source = str(data_dir / "odd")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalise(tuple(r) for r in jobs.daily_attendance(spark, source).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
