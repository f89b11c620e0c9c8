"""Streaming tallies over files that land in two waves, with a restart in between."""

import datetime as dt
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from rollbook import work_area
from rollbook.operators.summaries import period_counts_all_days
from rollbook.plans import history as hist
from rollbook.plans.backfill import backfill
from rollbook.sources.tables import load_inputs
from rollbook.streaming import tallies
from rollbook.streaming.loads import daily_attendance_stream
from rollbook.streaming.sinks import SummedBatches, finished, latest_snapshot, upsert_snapshot

from tests.compare import normalise

CUT = dt.date(2024, 10, 1)


def _run_two_waves(spark, periods):
    area = work_area(spark, "test-stream")
    landing, table, checkpoint = f"{area}/landing", f"{area}/table", f"{area}/checkpoint"
    early = F.col("as_of") < F.lit(CUT)
    for wave in (early, ~early):
        periods.where(wave).repartition(3).write.mode("append").parquet(landing)
        tallies.period_counts_stream(spark, landing, table, checkpoint, files_per_batch=2).awaitTermination()
    return normalise(tuple(r) for r in tallies.read_period_counts(spark, table).collect())


def test_counts_survive_a_restart(spark, data_dir):
    periods = load_inputs(spark, str(data_dir / "sf0.001")).periods
    want = normalise(tuple(r) for r in period_counts_all_days(periods).collect())
    assert _run_two_waves(spark, periods) == want


def test_replayed_late_and_compacted_batches_count_once(spark):
    path = work_area(spark, "test-sums") + "/table"
    sums = SummedBatches(path, ["state", "day"], compact_every=3)
    expected = Counter()
    for number in range(8):
        rows = [("CA", None, 1), ("WA", "2024-09-02", number), (f"S{number % 2}", "2024-09-03", 10)]
        batch = spark.createDataFrame(rows, "state string, day string, n long")
        sums.write(batch, number)
        if number in (2, 3, 6):  # written again after a restart, also when it was compacted
            sums = SummedBatches(path, ["state", "day"], compact_every=3)
            sums.write(batch, number)
        for state, day, n in rows:
            expected[state, day] += n
        assert {(row.state, row.day): row.n for row in sums.read(spark).collect()} == expected
    assert finished(spark, path, "through") == [2, 5] and finished(spark, path, "batch")[-2:] == [6, 7]


def test_halves_and_late_corrections_end_as_one_backfill(spark, data_dir):
    inputs = load_inputs(spark, str(data_dir / "odd"))
    start, end = dt.date(2024, 11, 18), dt.date(2024, 11, 21)
    area = work_area(spark, "test-loads")
    landings = {source: f"{area}/{source}" for source in ("periods", "CA", "WA")}
    inputs.periods = inputs.periods.where(F.col("school_date") <= F.lit(end))
    inputs.feeds = {state: feed.where(F.col("_calendardate") < "2024-11-22") for state, feed in inputs.feeds.items()}
    for table in ("streamed", "whole"):
        hist.create_history_table(spark, f"{area}/{table}", seed=inputs.history)
    # Half of the students' periods land first, the others with corrections of earlier weeks later.
    def part(student, first):
        return F.coalesce(F.col(student) % 2 == 0, F.lit(False)) == first

    for first in (True, False):
        inputs.periods.where(part("student_id", first)).write.mode("append").parquet(landings["periods"])
        for state, feed in inputs.feeds.items():
            feed.where(part("_studentid", first)).write.mode("append").parquet(landings[state])
        daily_attendance_stream(spark, inputs, landings, f"{area}/streamed", f"{area}/checkpoint", start).awaitTermination()
    backfill(spark, inputs, f"{area}/whole", start, end)
    streamed, whole = (normalise(tuple(r) for r in hist.read_history(spark, f"{area}/{table}").collect())
                       for table in ("streamed", "whole"))
    assert streamed == whole


def test_a_snapshot_leaves_the_work_behind_its_rows_to_many_tasks(spark):
    path = work_area(spark, "test-snapshot") + "/table"
    task = F.udf(lambda _site: TaskContext.get().partitionId(), "int")
    for batch_id, first in enumerate((0, 10)):
        batch = spark.range(first, first + 20, numPartitions=4).select(F.col("id").alias("site_id"), task("id").alias("task"))
        upsert_snapshot(batch, path, ["site_id"], batch_id)
        assert batch.sparkSession.read.parquet(f"{path}/batch={batch_id}").rdd.getNumPartitions() == 1
    rows = latest_snapshot(spark, path).collect()
    assert sorted(row.site_id for row in rows) == list(range(30))
    assert {row.task for row in rows if row.site_id >= 10} == {0, 1, 2, 3}
