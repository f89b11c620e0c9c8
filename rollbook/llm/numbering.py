"""Number rows from 0 without gaps, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import materialise


def with_offsets(rows: DataFrame, group: list[str], part: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group: parts of a group follow one another, each numbered on its own."""
    sizes = rows.groupBy(*group, part).agg(F.count("*").alias("part_rows"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, part, F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_start"))
    own = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order)) - 1
    numbered = rows.withColumn("part_row", own).join(offsets, [*group, part])
    return numbered.withColumn(name, (F.col("part_start") + F.col("part_row")).cast("long")).drop("part_row", "part_start")


def with_rank(rows: DataFrame, order: Column) -> DataFrame:
    """Add the position of each row in the given order as `rank`."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, order).withColumn("part", F.spark_partition_id())
    ranged = materialise(rows.sparkSession, ranged.withColumn("all_rows", F.lit(0)), "ranges")
    return with_offsets(ranged, ["all_rows"], "part", [order], "rank").drop("all_rows", "part")
