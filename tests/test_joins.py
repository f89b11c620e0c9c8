"""The NULL-spreading left join equals a plain left join."""

from pyspark.sql import functions as F

from rollbook.operators.joins import anti_join_nonnull, left_join_nonnull
from tests.compare import normalise


def test_left_join_with_many_null_keys(spark):
    left = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"))
    right = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z"), (2, "c")], "k long, w string")
    got = normalise(tuple(r) for r in left_join_nonnull(left, right, ["k"]).collect())
    want = normalise(tuple(r) for r in left.join(right, "k", "left").collect())
    assert got == want
    anti = normalise(tuple(r) for r in anti_join_nonnull(left, right, ["k"]).collect())
    assert anti == normalise(tuple(r) for r in left.join(right, "k", "left_anti").collect())


def test_null_key_rows_are_spread_over_partitions(spark):
    # A third of the left rows have a NULL key; with a plain shuffled join
    # they would all hash to one partition.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = spark.range(3000).select(
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id")).alias("k"),
            F.col("id").alias("v"))
        right = spark.range(100).select(F.col("id").alias("k"), F.lit("x").alias("w"))
        joined = left_join_nonnull(left, right, ["k"])
        spread = (joined.where(F.col("k").isNull())
                  .select(F.spark_partition_id().alias("p")).distinct().count())
        plain = (left.join(right, "k", "left").where(F.col("k").isNull())
                 .select(F.spark_partition_id().alias("p")).distinct().count())
        assert plain == 1
        assert spread >= 8
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
