"""Join helpers that keep shuffles balanced and broadcasts bounded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be sent whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check is a bounded count (it stops after ``max_rows + 1`` rows). A
    larger side is returned unmarked, so the planner falls back to a shuffled
    join instead of sending an oversized table to every task.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Buckets over which rows with a NULL join key are spread.
NULL_KEY_BUCKETS = 1024


def left_join_nonnull(left: DataFrame, right: DataFrame, keys: list[str],
                      buckets: int = NULL_KEY_BUCKETS, how: str = "left", keep_spread: bool = False) -> DataFrame:
    """Left join on ``keys`` that spreads rows with a NULL key over many tasks.

    A NULL key can match nothing, but a shuffled join hashes every such row
    to the same task. Here each left row also carries a spread value: a
    deterministic hash bucket of the whole row when a key is NULL, else 0;
    every right row (NULL keys removed, as they can never match) carries 0.
    Joining on the keys plus the spread gives exactly the left-join result,
    while NULL-key rows hash to up to ``buckets`` different partitions. The
    bucket is a hash of the row rather than a random number, so a recomputed
    task after an executor loss sends every row to the same place again.
    With ``keep_spread`` the value stays as ``_spread``, so that grouping by it
    and the keys needs no further shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row_hash = F.expr("xxhash64(*)")
    spread_left = F.when(any_null, F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0))
    all_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # Always 0, but computed from the keys (bucket of a one-bucket hash), so the
    # optimizer cannot fold it into a constant and drop it from the join keys.
    spread_right = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1))
    lhs = left.withColumn("_spread", spread_left.cast("long"))
    rhs = right.where(all_set).withColumn("_spread", spread_right.cast("long"))
    joined = lhs.join(rhs, [*keys, "_spread"], how)
    return joined if keep_spread else joined.drop("_spread")


def anti_join_nonnull(left: DataFrame, right: DataFrame, keys: list[str],
                      buckets: int = NULL_KEY_BUCKETS) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` on ``keys``; NULL-key rows are spread the same way."""
    return left_join_nonnull(left, right.select(*keys).distinct(), keys, buckets, "left_anti")
