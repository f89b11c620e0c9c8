"""The attendance history table: a Parquet table partitioned by ``school_date``.

Writes replace whole dates. New rows are first written beside the table, so
they are fully computed (and their lineage cut) before it changes; then all
dates switch at once for ``read_history`` (see ``reloads``). Behind the switch
each date is swapped in by a dynamic partition overwrite, and dates that
received no rows are emptied through a static partition overwrite. Readers list
the files on every read, so a view over the table always shows its current
contents. Run one writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schemas
from rollbook.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast
from rollbook.operators.latest import HIDDEN_SITES, exclude_sites
from rollbook.plans.reloads import Reload, read_reloaded, unfinished_reload
from rollbook.plans.site_dates import note_sites, notes_exist, notes_path
from rollbook.session import materialise, work_area

PARTITION_COLUMN = "school_date"
UNDATED = f"{PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__"
LATEST_VIEW = "daily_attendance"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return fs.exists(jpath)


def partition_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders right under a table, such as ``school_date=2024-09-02``; none if it does not exist."""
    fs, table = _fs_path(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(table)} if fs.exists(table) else set()


def with_null_metrics(base_rows: DataFrame) -> DataFrame:
    """Twelve base columns widened to the 34-column layout with NULL metrics."""
    metric_fields = schemas.HISTORY.fields[len(schemas.BASE_COLUMNS):]
    return base_rows.select(
        *schemas.BASE_COLUMNS,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in metric_fields])


def _write_partitions(rows: DataFrame, path: str, mode: str) -> None:
    # Rebalancing by date gives tasks of even size: a large date is split over
    # several tasks and small dates share one, so files stay few and none is
    # oversized. Unlike range partitioning it doesn't read the rows once more to
    # sample them. Rows are written sorted by site and student within each date.
    (rows.select(*schemas.HISTORY_COLUMNS)
     .hint("rebalance", F.col(PARTITION_COLUMN))
     .sortWithinPartitions(PARTITION_COLUMN, "site_id", "student_id")
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))


def create_history_table(spark: SparkSession, path: str,
                         seed: DataFrame | None = None) -> bool:
    """Create the 34-column table at ``path`` if it is absent; True if it was created.

    The rows of an existing table are never altered, but a reload that stopped
    partway is finished. ``seed`` (twelve base columns) fills a
    new table with stored day rows whose metrics are unknown. A file without
    rows keeps the columns readable while the table holds no dates.
    """
    if table_exists(spark, path):
        finish_reload(spark, path)
        return False
    rows = (with_null_metrics(seed.select(*schemas.BASE_COLUMNS)) if seed is not None
            else spark.createDataFrame([], schemas.HISTORY))
    _write_partitions(rows, path, "errorifexists")
    spark.createDataFrame([], schemas.HISTORY).drop(PARTITION_COLUMN).write.mode("append").parquet(f"{path}/{UNDATED}")
    note_all_sites(rows, path)
    return True


def note_all_sites(rows: DataFrame, path: str) -> None:
    """Note the schools of all rows of a table that has no notes yet."""
    spark = rows.sparkSession
    dates = [name.split("=", 1)[1] for name in partition_names(spark, path) if name.startswith(f"{PARTITION_COLUMN}=")]
    dates = [dt.date.fromisoformat(day) for day in dates if day[0].isdigit()]
    note_sites(rows, path, dates or [dt.date(1970, 1, 1)])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All 34 columns of the table, in declared order; empty if it does not exist."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.HISTORY)

    def read(files: str) -> DataFrame:
        return spark.read.schema(schemas.HISTORY).parquet(files).select(*schemas.HISTORY_COLUMNS)

    return read_reloaded(spark, path, read)


def read_history_base(spark: SparkSession, path: str) -> DataFrame:
    """The twelve base columns of the table, the part later loads read back."""
    return read_history(spark, path).select(*schemas.BASE_COLUMNS)


def _catalog_name(path: str) -> str:
    return "rollbook_history_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _register(spark: SparkSession, path: str) -> str:
    name = _catalog_name(path)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HISTORY.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{path}'")
    return name


def delete_days(spark: SparkSession, path: str, dates: list[dt.date]) -> None:
    """Remove every row of the given school dates, whatever their state or site.

    Each date is overwritten with no rows through a static partition
    overwrite, which empties exactly that date; deleting a date with no rows
    changes nothing.
    """
    finish_reload(spark, path)
    _empty_days(spark, path, dates)


def _empty_days(spark: SparkSession, path: str, dates: list[dt.date]) -> None:
    stored = partition_names(spark, path)
    dates = [day for day in sorted(set(dates)) if f"{PARTITION_COLUMN}={day}" in stored]
    if not dates:
        return
    name = _register(spark, path)
    others = [f for f in schemas.HISTORY.fields if f.name != PARTITION_COLUMN]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in others)
    for day in dates:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = DATE '{day}') "
                  f"SELECT {empty} WHERE 1 = 0")
    note_sites(spark.createDataFrame([], schemas.HISTORY), path, dates)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to the table without touching or deduplicating existing rows.

    Stage rows that are costly to compute, as their dates are looked up first.
    """
    dates = [row[0] for row in rows.select(PARTITION_COLUMN).distinct().collect() if row[0] is not None]
    finish_reload(rows.sparkSession, path)
    _write_partitions(rows, path, "append")
    if dates:
        note_sites(rows, path, dates, keep=True)


def stage_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Compute ``rows`` into a staging folder under the shared checkpoint folder.

    Writing before changing the table cuts the rows' lineage, so a later
    write never re-reads a table it is changing.
    """
    staging = work_area(spark, "staging")
    _write_staged(rows, staging)
    return spark.read.schema(schemas.HISTORY).parquet(staging)


def _write_staged(rows: DataFrame, staging: str) -> None:
    rows.select(*schemas.HISTORY_COLUMNS).write.parquet(staging)


def replace_days(spark: SparkSession, rows: DataFrame, path: str,
                 dates: list[dt.date]) -> None:
    """Make each listed date hold exactly ``rows`` of that date; other dates keep theirs.

    Rows dated outside the list are ignored. A listed date with no new rows
    ends up empty. The rows are computed before the table changes, so they may
    be derived from the table itself. Readers see all dates change at once, and
    a failure leaves either the old rows or the new ones, never some of each.
    """
    dates = sorted(set(dates))
    if not dates:
        return
    reload = Reload.new(path)
    _write_staged(rows.where(F.col(PARTITION_COLUMN).isin(dates)), reload.rows_path)
    finish_reload(spark, path)
    reload.switch(spark, dates)
    finish_reload(spark, path)
    files, own_rows = _fs_path(spark, reload.rows_path)
    files.delete(own_rows, True)


def finish_reload(spark: SparkSession, path: str) -> None:
    """Put the rows of a reload that readers see already into the table's own files; can be repeated after a failure."""
    reload = unfinished_reload(spark, path)
    if not reload:
        return
    staged = spark.read.schema(schemas.HISTORY).parquet(reload.rows_path)
    written = {row[0] for row in staged.select(PARTITION_COLUMN).distinct().collect()}
    _empty_days(spark, path, [day for day in reload.dates(spark) if day not in written])
    if written:
        _write_partitions(staged, path, "overwrite")
        note_sites(staged, path, sorted(written))
    reload.finish(spark)


def latest_rows(history: DataFrame, hidden_sites: tuple[int, ...] = HIDDEN_SITES) -> DataFrame:
    """Every row of each visible site's latest school date (ties and repeats kept).

    The latest dates, one row per school, are found in one scan of two columns
    and written down, then broadcast after a check of their number, so the
    stored rows themselves are not shuffled.
    """
    visible = exclude_sites(history, hidden_sites)
    latest = visible.groupBy("site_id").agg(F.max("school_date").alias("school_date"))
    latest = materialise(history.sparkSession, latest, "latest-dates")
    return visible.join(checked_broadcast(latest), ["site_id", "school_date"], "left_semi").select(*history.columns)


def publish_view(spark: SparkSession, path: str, name: str = LATEST_VIEW,
                 hidden_sites: tuple[int, ...] = HIDDEN_SITES) -> None:
    """Create or replace a catalog view of each visible site's latest day in the table.

    The view is defined over the table's location, so every query against it
    lists the files again and sees the table as it is when read, in any session
    that shares the catalog. The latest dates come from the notes that every
    write keeps, and only files of those dates are opened. A new date shows once
    it is noted, after all its rows are in place; a date that is reloaded while it
    is the latest can be missing for the moment in which its files are swapped.
    The table is created if it is absent.
    """
    create_history_table(spark, path)
    if not notes_exist(spark, path):
        note_all_sites(read_history(spark, path), path)
    few = spark.read.parquet(notes_path(path)).select("site_id").distinct().limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
    hidden = ", ".join(str(int(s)) for s in hidden_sites)
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.HISTORY.fields)
    visible = "site_id IS NOT NULL" + (f" AND site_id NOT IN ({hidden})" if hidden else "")
    spark.sql(f"""CREATE OR REPLACE VIEW {name} AS
        WITH visible AS (SELECT {columns} FROM parquet.`{path}` WHERE {visible}),
             latest AS (SELECT site_id, MAX(school_date) AS school_date FROM parquet.`{notes_path(path)}` WHERE {visible} GROUP BY site_id)
        SELECT {"/*+ BROADCAST(latest) */" if few else ""} visible.*
        FROM visible LEFT SEMI JOIN latest
          ON visible.site_id = latest.site_id AND visible.school_date = latest.school_date""")
