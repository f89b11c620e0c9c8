"""Approximate statistics against exact counts and ranks."""

import math

from pyspark.sql import functions as F

from rollbook.operators.summaries import (
    approx_present_rate_quantiles,
    approx_students_per_site,
    chronic_absence,
    present_rates_by_site,
)
from rollbook.sources.tables import load_inputs


def test_distinct_students_within_five_percent(spark, data_dir):
    periods = load_inputs(spark, str(data_dir / "odd")).periods
    approx = {r.site_id: r.approx_students for r in approx_students_per_site(periods).collect()}
    exact = {r.site_id: r.n for r in periods.where(F.col("site_id").isNotNull())
             .groupBy("site_id").agg(F.countDistinct("student_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n, site


def test_quantiles_have_ranks_near_the_targets(spark, data_dir):
    periods = load_inputs(spark, str(data_dir / "odd")).periods
    rates = {}
    for r in present_rates_by_site(periods, 2025).collect():
        rates.setdefault(r.site_id, []).append(r.rate)
    got = {r.site_id: (r.p50, r.p90) for r in approx_present_rate_quantiles(periods, 2025).collect()}
    assert got.keys() == rates.keys()
    for site, values in rates.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in zip((0.5, 0.9), got[site]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (site, q)


def test_absence_counts_known_days_once(spark):
    days = [(f"2024-09-{day:02}", True) for day in range(2, 11)]  # nine days present
    rows = [(1, 7, 2025, date, present) for date, present in days]
    repeated_absence = [(1, 7, 2025, "2024-09-11", False)] * 3
    unknown = [(1, 7, 2025, "2024-09-12", None), (2, 7, 2025, "2024-09-12", None)]
    often_absent = [(3, 7, 2025, "2024-09-02", True), (3, 7, 2025, "2024-09-03", False)]
    history = spark.createDataFrame(rows + repeated_absence + unknown + often_absent,
                                    "student_id long, site_id long, academic_year long, school_date string, is_present boolean")
    assert [tuple(row) for row in chronic_absence(history).collect()] == [(7, 2025, 2, 1, 50.0)]
