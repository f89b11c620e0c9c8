"""State attendance extracts, read with their schemas into one typed table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import lenient_date
from rollbook.functions.presence import STATE_FEEDS, StateFeed
from rollbook.sources.tables import read_table

FEED_COLUMNS = ["state", "sis_student_id", "raw_date", "school_date", "value", "is_present"]


def read_feed(spark: SparkSession, path: str, feed: StateFeed) -> DataFrame:
    """Read one state's raw extract with its declared schema."""
    return read_table(spark, path, feed.schema, feed.table)


def typed_feed(raw: DataFrame, feed: StateFeed) -> DataFrame:
    """One state's extract as (state, sis_student_id, raw_date, school_date, value, is_present)."""
    value = F.col(feed.value_column).cast("double")
    return raw.select(
        F.lit(feed.state).alias("state"),
        F.col("_studentid").alias("sis_student_id"),
        F.col("_calendardate").alias("raw_date"),
        lenient_date("_calendardate").alias("school_date"),
        value.alias("value"),
        feed.rule(value).alias("is_present"),
    )


def ingest_sis_feeds(feeds: dict[str, DataFrame],
                     specs: dict[str, StateFeed] | None = None) -> DataFrame:
    """All feed rows of every state in one table; no row is dropped."""
    specs = specs or STATE_FEEDS
    parts = [typed_feed(df, specs[code]) for code, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass
class FeedRead:
    """Feed rows, with counts that Spark takes while it reads them.

    The counts are there once a query over all of ``rows`` has run, and cost no
    scan of their own. They belong to the first such query; asking before it
    waits for one.
    """

    rows: DataFrame
    observed: dict[str, Observation]

    def counts(self) -> dict[str, dict[str, int]]:
        """For each state, n_rows and n_unparsed_dates: rows whose date text isn't a date, NULL included."""
        return {state: dict(observation.get) for state, observation in self.observed.items()}


def read_feeds(feeds: dict[str, DataFrame], specs: dict[str, StateFeed] | None = None) -> FeedRead:
    """All feed rows of every state in one table, with the rows whose date doesn't parse counted on the way."""
    specs, observed, parts = specs or STATE_FEEDS, {}, []
    for code, raw in feeds.items():
        observed[code] = Observation(f"feed rows of {code}")
        parts.append(typed_feed(raw, specs[code]).observe(
            observed[code], F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("school_date").isNull()).alias("n_unparsed_dates")))
    return FeedRead(reduce(DataFrame.unionByName, parts), observed)
