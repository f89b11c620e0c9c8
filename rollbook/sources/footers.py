"""The schemas stored in the footers of a table's Parquet files.

Spark takes the schema of one file for the whole table. Here tasks open every
file, read only its footer, and return the distinct schemas.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

#: Files whose footers one task reads, if there are many.
FILES_PER_TASK = 200


def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, schema as JSON) for each file."""
    for batch in batches:
        files, found = batch.column(0).to_pylist(), []
        for file in files:
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_file(path) as opened:
                found.append(from_arrow_schema(pq.read_schema(opened)).json())
        yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(found)], ["file", "schema"])


def _opens(file: str) -> bool:
    """Whether footers in this file's store can be read without Spark's own readers."""
    try:
        fs.FileSystem.from_uri(file)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def _read_by_spark(spark: SparkSession, files: list[str]) -> DataFrame:
    """As `read_footers`, by asking Spark for the schema of one file after another, several at once."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        found = pool.map(lambda file: spark.read.parquet(file).schema.json(), files)
        return spark.createDataFrame(list(zip(files, found, strict=True)), "file string, schema string")


def file_schemas(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, str, int]]:
    """Each distinct schema, with one file that has it and the number of those that do."""
    if _opens(files[0]):
        tasks = -(-len(files) // FILES_PER_TASK)
        listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(max(tasks, min(len(files), 8)))
        found = listed.mapInArrow(read_footers, "file string, schema string")
    else:
        found = _read_by_spark(spark, files)
    distinct = found.groupBy("schema").agg(F.min("file").alias("file"), F.count("*").alias("files"))
    return [(T.StructType.fromJson(json.loads(row["schema"])), row["file"], row["files"]) for row in distinct.collect()]
