"""Latest stored day per school, and the hidden-site filter of the published view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN_SITES = (1,)


def exclude_sites(history: DataFrame, sites: tuple[int, ...] = HIDDEN_SITES) -> DataFrame:
    """Rows whose site is known and not hidden."""
    return history.where(F.col("site_id").isNotNull() & ~F.col("site_id").isin(list(sites)))


def last_day_per_site(history: DataFrame) -> DataFrame:
    """Greatest stored school date of each known site, over all academic years."""
    return (history.where(F.col("site_id").isNotNull())
            .groupBy("site_id").agg(F.max("school_date").alias("last_school_day")))
