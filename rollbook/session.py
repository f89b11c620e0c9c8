"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when its measured size is small) and
# splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

#: Spark's setting that removes a query's shuffle files when it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting that shuffles both sides of a join again unless they are dealt out by all of its keys.
ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Let a Spark setting have a value for a while."""
    kept = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if kept is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, kept)


def get_or_create_session(master: str | None = None, app_name: str = "rollbook",
                          shuffle_partitions: int | None = None,
                          extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh local folder is made
    and set, which is safe because every task runs on this machine. On a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="rollbook-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_area(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/rollbook-{label}-{uuid.uuid4().hex[:12]}"


def materialise(spark: SparkSession, df: DataFrame, label: str,
                made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the original inputs) and lets several later branches share one
    computation. Shuffle files are removed once the rows are written. The folder is appended to ``made`` so the caller can remove
    it with ``remove_made`` once everything reading it has run.
    """
    path = work_area(spark, label)
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Delete folders this run created with ``materialise`` (and only those)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        jpath = jvm.org.apache.hadoop.fs.Path(made.pop())
        jpath.getFileSystem(conf).delete(jpath, True)
