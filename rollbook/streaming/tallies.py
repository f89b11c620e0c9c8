"""Streaming tallies kept current while attendance rows arrive.

Every stream reads Parquet files as they land in a folder and writes each
batch's counts through an idempotent ``foreachBatch`` sink. Counts are added up
on reading, so no stream keeps state for the students or dates it has seen, and
a correction counts however late it comes. A stopped query resumes from its
checkpoint exactly where it left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook import schemas
from rollbook.functions.classes import PERIOD_CLASSES, count_in_class
from rollbook.functions.presence import STATE_FEEDS
from rollbook.sources.feeds import typed_feed
from rollbook.streaming.sinks import SummedBatches, latest_snapshot, upsert_snapshot


def _read(spark: SparkSession, landing: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(rows: DataFrame, sink, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = (rows.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _start_counts(rows: DataFrame, table: str, keys: list[str], counts: list[Column], checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    sums = SummedBatches(table, keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums.write(batch.groupBy(*keys).agg(*counts), batch_id)

    return _start(rows, sink, checkpoint, available_now)


PERIOD_KEYS = ["student_id", "school_date"]
PRESENCE_KEYS = ["state", "sis_student_id", "school_date"]


def period_counts_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Per-student, per-date period counts, updated as period rows (late ones too) arrive."""
    rows = _read(spark, landing, schemas.PERIOD_ATTENDANCE, files_per_batch)
    counts = [F.count(F.lit(1)).alias("num_periods_today"),
              *[count_in_class(c).alias(f"num_periods_{c}_today") for c in PERIOD_CLASSES]]
    return _start_counts(rows.where(F.col("student_id").isNotNull()), table, PERIOD_KEYS, counts, checkpoint, available_now)


def read_period_counts(spark: SparkSession, table: str) -> DataFrame:
    return SummedBatches(table, PERIOD_KEYS).read(spark)


def sis_presence_stream(spark: SparkSession, landings: dict[str, str], table: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per (state, feed student, date) tallies of rows, present rows and rows without a value.

    Rows whose date text does not parse are tallied under a NULL date, so
    ``unparsed_dates`` can report them per state.
    """
    parts = []
    for state, landing in landings.items():
        feed = STATE_FEEDS[state]
        parts.append(typed_feed(_read(spark, landing, feed.schema, files_per_batch), feed))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counts = [F.count(F.lit(1)).alias("n_rows"),
              F.count_if(F.col("is_present")).cast("long").alias("n_present"),
              F.count_if(F.col("value").isNull()).cast("long").alias("n_unknown")]
    return _start_counts(rows, table, PRESENCE_KEYS, counts, checkpoint, available_now)


def read_sis_presence(spark: SparkSession, table: str) -> DataFrame:
    rows = SummedBatches(table, PRESENCE_KEYS).read(spark)
    return (rows.where(F.col("sis_student_id").isNotNull() & F.col("school_date").isNotNull())
            .select("state", "sis_student_id", "school_date", "n_rows", "n_present", "n_unknown"))


def unparsed_dates(spark: SparkSession, table: str) -> DataFrame:
    """Rows per state whose date text did not parse, from the presence tallies."""
    return (SummedBatches(table, PRESENCE_KEYS).read(spark).where(F.col("school_date").isNull())
            .groupBy("state").agg(F.sum("n_rows").alias("n_unparsed_dates")))


def latest_day_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Each site's latest stored school date, kept current as history rows arrive in any order.

    The one stream with state: a date for each site.
    """
    rows = _read(spark, landing, schemas.HISTORY_BASE, files_per_batch)
    agg = (rows.where(F.col("site_id").isNotNull())
           .groupBy("site_id").agg(F.max("school_date").alias("last_school_day")))
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(batch, table, ["site_id"], batch_id)

    return _start(agg, sink, checkpoint, available_now, mode="update")


def read_latest_days(spark: SparkSession, table: str, hidden_sites: tuple[int, ...] = (1,)) -> DataFrame:
    snap = latest_snapshot(spark, table)
    if snap is None:
        return spark.createDataFrame([], "site_id bigint, last_school_day date")
    return snap.where(~F.col("site_id").isin(list(hidden_sites))).select("site_id", "last_school_day")


def late_arrival_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per load date: period rows arrived and how many belong to earlier school dates."""
    rows = _read(spark, landing, schemas.PERIOD_ATTENDANCE, files_per_batch)
    counts = [F.count(F.lit(1)).alias("n_rows"),
              F.count_if(F.col("school_date") < F.col("as_of")).cast("long").alias("n_late")]
    return _start_counts(rows, table, ["as_of"], counts, checkpoint, available_now)


def read_late_arrivals(spark: SparkSession, table: str) -> DataFrame:
    return SummedBatches(table, ["as_of"]).read(spark)
