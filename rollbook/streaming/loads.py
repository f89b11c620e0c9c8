"""Daily snapshots loaded as soon as a date's feeds and class periods have landed.

Class periods and each state's feed land in folders of their own. A date counts
as arrived when every folder holds rows of that date or a later one. Each
micro-batch loads the dates that have arrived since, and reloads from the
earliest date that its rows touch, since later dates build on earlier ones. So
the table ends as after one backfill over all landed rows, however they were
split. A small log beside the table records how far each folder and the loads
have come; a replayed micro-batch loads the same dates again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook import schemas
from rollbook.functions.dates import lenient_date
from rollbook.functions.presence import STATE_FEEDS
from rollbook.plans import history as hist
from rollbook.plans.backfill import backfill
from rollbook.sources.tables import AttendanceInputs

LOG_FOLDER = "_stream_loaded"
PERIODS, LOADED = "periods", "loaded"


def progress(spark: SparkSession, table: str) -> dict[str, dt.date]:
    """Newest date of each landing folder, and under LOADED that of the loads."""
    path = f"{table.rstrip('/')}/{LOG_FOLDER}"
    if not hist.table_exists(spark, path):
        return {}
    log = spark.read.schema("source string, newest date").parquet(path)
    return dict(log.groupBy("source").agg(F.max("newest")).collect())


def _record(spark: SparkSession, table: str, newest: dict[str, dt.date]) -> None:
    (spark.createDataFrame(list(newest.items()), "source string, newest date").coalesce(1)
     .write.mode("append").parquet(f"{table.rstrip('/')}/{LOG_FOLDER}"))


def daily_attendance_stream(spark: SparkSession, inputs: AttendanceInputs, landings: dict[str, str],
                            table: str, checkpoint: str, start: dt.date,
                            files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the run dates from ``start`` on loaded as their rows land.

    ``landings`` names the folder of the class periods (``periods``) and of each
    state's feed (``CA``, ``WA``); ``inputs`` supplies the other tables.
    """
    layouts = {PERIODS: schemas.PERIOD_ATTENDANCE} | {state: feed.schema for state, feed in STATE_FEEDS.items()}

    def arrivals(source: str) -> DataFrame:
        reader = spark.readStream.schema(layouts[source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        day = F.col("school_date") if source == PERIODS else lenient_date("_calendardate")
        return reader.parquet(landings[source]).select(F.lit(source).alias("source"), day.alias("school_date"))

    def load(batch: DataFrame, _batch_id: int) -> None:
        touched = (batch.where(F.col("school_date").isNotNull()).groupBy("source")
                   .agg(F.min("school_date").alias("first"), F.max("school_date").alias("last")).collect())
        if not touched:
            return
        _record(spark, table, {row["source"]: row["last"] for row in touched})
        newest = progress(spark, table)
        if not all(source in newest for source in layouts):
            return
        arrived = min(newest[source] for source in layouts)
        first = min(row["first"] for row in touched)
        first = max(start, min(first, newest[LOADED] + dt.timedelta(days=1)) if LOADED in newest else start)
        if arrived < first:
            return
        landed = {source: spark.read.schema(layout).parquet(landings[source]) for source, layout in layouts.items()}
        current = replace(inputs, periods=landed[PERIODS], feeds={state: landed[state] for state in STATE_FEEDS})
        backfill(spark, current, table, first, arrived)
        _record(spark, table, {LOADED: arrived})

    rows = reduce(DataFrame.unionByName, map(arrivals, layouts))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
