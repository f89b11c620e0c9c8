"""Idempotent sinks for streams written with ``foreachBatch``.

Counts are written batch by batch and added up on reading, so a stream keeps no
state however many keys it meets. Small tables are kept as snapshots. A
micro-batch replayed after a failure or restart has the same number and rows as
before, and leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import remove_made


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def finished(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the completely written folders ``<kind>=<number>`` under ``path``, in order."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.listStatus(jpath) if status.getPath().getName().startswith(f"{kind}=")]
    return sorted(int(folder.getName().split("=", 1)[1]) for folder in folders
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


class SummedBatches:
    """A table of counts by key at ``path``: one folder for each batch, summed on reading.

    After every ``compact_every`` batches, their sum goes into one folder, which
    readers use in place of the batches up to it; so they open at most that many
    folders and one more. Folders that this object has written are removed one
    compaction later, when readers that had listed them are done.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 50):
        self.path, self.keys, self.compact_every = path, keys, compact_every
        self.covered: list[str] = []
        self.written: list[str] = []

    def read(self, spark: SparkSession) -> DataFrame:
        """Each key once, with its counts over all batches. A NULL key is a key as well."""
        sums = finished(spark, self.path, "through")[-1:]
        batches = [number for number in finished(spark, self.path, "batch") if not sums or number > sums[0]]
        folders = [f"{self.path}/through={number}" for number in sums] + [f"{self.path}/batch={number}" for number in batches]
        rows = spark.read.parquet(*folders)
        return rows.groupBy(*self.keys).agg(*[F.sum(name).alias(name) for name in rows.columns if name not in self.keys])

    def write(self, counts: DataFrame, batch_id: int) -> None:
        """Store one batch's counts; writing a batch again replaces it."""
        spark, folder = counts.sparkSession, f"{self.path}/batch={batch_id}"
        counts.write.mode("overwrite").parquet(folder)
        self.written.append(folder)
        last = (finished(spark, self.path, "through") or [-1])[-1]
        if batch_id - last >= self.compact_every:
            folder = f"{self.path}/through={batch_id}"
            self.read(spark).write.mode("overwrite").parquet(folder)
            remove_made(spark, self.covered)
            self.covered, self.written = self.written, [folder]


def upsert_snapshot(batch: DataFrame, path: str, keys: list[str], batch_id: int) -> None:
    """Keep a small keyed table as numbered snapshots; snapshot ``batch_id`` merges the batch.

    For tables bounded by a dimension (one row per school): each batch writes
    the whole merged table as a new snapshot, and readers take the newest.
    Rewriting the snapshot of a replayed batch gives the same result.
    """
    spark = batch.sparkSession
    previous = latest_snapshot(spark, path, before=batch_id)
    merged = batch = batch.persist()
    if previous is not None:
        merged = previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    # One file, through a shuffle: with coalesce, one task would also do all the work behind these rows.
    try:
        merged.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    finally:
        batch.unpersist()


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot written by ``upsert_snapshot`` (optionally older than a batch)."""
    ids = [number for number in finished(spark, path, "batch") if before is None or number < before]
    return spark.read.parquet(f"{path}/batch={ids[-1]}") if ids else None
