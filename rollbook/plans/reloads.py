"""Reloads that readers see whole: all dates of a reload change at once.

The new rows are complete in a folder inside the table before anything changes.
The switch is one small file that appears under its final name at once. From
then on readers take the reload's dates from that folder, while the rows are
put into the table's own files behind it; then the file is renamed and the
table is read directly again.

A writer that fails before the switch has changed nothing. One that fails after
it leaves a table that reads as reloaded, and the next write finishes its work.
The folders lie under a name that Spark skips when it reads the table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SWITCHED, FINISHED = ".switched", ".finished"


@dataclass(frozen=True)
class Reload:
    """New rows for some dates of a table, in a folder of their own."""

    table: str
    name: str

    @classmethod
    def new(cls, table: str) -> Reload:
        return cls(table, uuid.uuid4().hex)

    @property
    def rows_path(self) -> str:
        return f"{_folder(self.table)}/{self.name}"

    def switch(self, spark: SparkSession, dates: list[dt.date]) -> None:
        """Let readers take the given dates from this reload's rows."""
        files, draft = _files(spark, f"{self.rows_path}.draft")
        out = files.create(draft, False)
        out.write(json.dumps([day.isoformat() for day in dates]).encode())
        out.close()
        _rename(spark, f"{self.rows_path}.draft", self.rows_path + SWITCHED)

    def dates(self, spark: SparkSession) -> list[dt.date]:
        files, switched = _files(spark, self.rows_path + SWITCHED)
        read = files.open(switched)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(read, "UTF-8")
        finally:
            read.close()
        return [dt.date.fromisoformat(day) for day in json.loads(text)]

    def finish(self, spark: SparkSession) -> None:
        """Let readers use the table's own files again, which hold the rows by now."""
        _rename(spark, self.rows_path + SWITCHED, self.rows_path + FINISHED)


def _folder(table: str) -> str:
    return f"{table}/_reloads"


def _files(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _rename(spark: SparkSession, old: str, new: str) -> None:
    files, source = _files(spark, old)
    if not files.rename(source, _files(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def _marks(spark: SparkSession, table: str) -> set[str]:
    """Names of the files that tell how far each reload has come."""
    files, folder = _files(spark, _folder(table))
    names = {status.getPath().getName() for status in files.listStatus(folder)} if files.exists(folder) else set()
    return {name for name in names if name.endswith((SWITCHED, FINISHED))}


def unfinished_reload(spark: SparkSession, table: str) -> Reload | None:
    """The reload whose rows aren't all in the table's own files yet; a table has one at most, as it has one writer."""
    return next((Reload(table, name.removesuffix(SWITCHED)) for name in _marks(spark, table) if name.endswith(SWITCHED)), None)


def read_reloaded(spark: SparkSession, table: str, read) -> DataFrame:
    """The rows of a table, listed by ``read(path)``, with the dates of an unfinished reload taken from its rows.

    Files are listed again if a reload switched or finished meanwhile. A reader
    that is still running when its files are replaced fails, and can be run again.
    """
    while True:
        before = _marks(spark, table)
        rows, reload = read(table), unfinished_reload(spark, table)
        if reload:
            replaced = F.coalesce(F.col("school_date").isin(reload.dates(spark)), F.lit(False))
            rows = rows.where(~replaced).unionByName(read(reload.rows_path))
        if _marks(spark, table) == before:
            return rows
