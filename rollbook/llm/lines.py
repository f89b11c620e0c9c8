"""Reversible line deduplication: drop the lines that many documents share.

An exact table counts, for each line, the documents that have it. Cuckoo
filters, one for each shard of the lines, hold the lines that have reached the
limit. Adding documents raises counts, removing them lowers counts, and lines
that cross the limit are inserted into or deleted from their shard's filter,
so removing a batch undoes its addition. The filters find the few lines worth
looking up; the exact table then decides, so false hits drop nothing. Small
filters are sent to the tasks that read the texts; once they are large, lines are
sent to their shard's filter instead. The number of shards grows with the lines
they hold.

Lines are compared without surrounding whitespace and with A-Z lower-cased. A
null text counts as one empty line and stays null; empty lines are never
dropped. A line repeated within a document counts once for it. Rows that repeat
a doc_id count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from rollbook.llm.cuckoo import CuckooFilter, ShardedFilters
from rollbook.llm.words import text_pieces
from rollbook.session import materialise

#: Least number of shards, and frequent lines of one shard from which there are more.
SHARDS, SHARD_LINES = 64, 500_000

#: Filters of more bytes than this aren't sent to the tasks that read the texts.
MAX_FILTER_BYTES = 64 << 20

#: Tasks among which the lines of one shard are spread, as one line may be in a large part of all documents.
SPREAD = 8

KEYS = ArrayType(BinaryType())
FILTERS = "shard int, cells binary"
REST = StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType())


def line_key(line: bytes) -> bytes:
    """16 bytes that identify a normalised line; none for an empty one."""
    line = line.strip().lower()
    return blake2b(line, digest_size=16).digest() if line else b""


def _keys(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The distinct keys of each text's lines, piece by piece."""
    for piece in text_pieces(texts):
        yield [list(dict.fromkeys(key for key in map(line_key, text.split(b"\n")) if key)) for text in piece]


@F.arrow_udf(KEYS)
def line_keys(texts: pa.Array) -> pa.Array:
    return pa.array([keys for piece in _keys(texts) for keys in piece], pa.list_(pa.binary()))


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


class LineIndex:
    """How many documents have each line, with filters for the lines that `min_documents` or more share.

    counts: (key, documents). filters: (shard, cells), a row for each of the
    `shards` that has such lines. add() and remove() return a new index and leave
    this one as it is.
    """

    def __init__(self, counts: DataFrame, filters: DataFrame, min_documents: int, shards: int):
        self.counts, self.filters, self.min_documents, self.shards = counts, filters, min_documents, shards

    @classmethod
    def of(cls, documents: DataFrame, min_documents: int) -> LineIndex:
        spark = documents.sparkSession
        counts = spark.createDataFrame([], "key binary, documents long")
        filters = spark.createDataFrame([], FILTERS)
        return cls(counts, filters, min_documents, SHARDS).add(documents)

    def add(self, documents: DataFrame) -> LineIndex:
        return self._changed(documents, 1)

    def remove(self, documents: DataFrame) -> LineIndex:
        """Take back documents that were added before, given with the same texts."""
        return self._changed(documents, -1)

    def _changed(self, documents: DataFrame, sign: int) -> LineIndex:
        spark, limit = documents.sparkSession, self.min_documents
        fresh = documents.select(F.explode(line_keys("text")).alias("key")).groupBy("key").agg(F.count("*").alias("fresh"))
        before = self.counts.select("key", F.col("documents").alias("before"), F.lit(0).cast("long").alias("fresh"))
        both = before.unionByName(fresh.select("key", F.lit(0).cast("long").alias("before"), (sign * F.col("fresh")).alias("fresh")))
        totals = both.groupBy("key").agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("fresh")).alias("documents"))
        totals = materialise(spark, totals, "line-counts")
        frequent, was_frequent = F.col("documents") >= limit, F.col("before") >= limit
        shards, filters = self.shards, self.filters
        if totals.where(frequent).count() > shards * SHARD_LINES:
            # All filters are built anew over more shards.
            shards, filters = 2 * totals.where(frequent).count() // SHARD_LINES, spark.createDataFrame([], FILTERS)
            was_frequent = F.lit(False)
        touched = totals.where(frequent | was_frequent).select(
            shard_of("key", shards).alias("shard"), "key", frequent.alias("frequent"), was_frequent.alias("was"))
        filters = filters.groupBy("shard").cogroup(touched.groupBy("shard")).applyInArrow(_refresh, FILTERS)
        counts = totals.where("documents > 0").select("key", "documents")
        return LineIndex(counts, materialise(spark, filters, "line-filters"), limit, shards)

    def drop_shared_lines(self, documents: DataFrame) -> DataFrame:
        """The documents without the lines that reached the limit, and how many lines they had (n_lines) and lost (n_dropped)."""
        size = self.filters.agg(F.sum(F.length("cells"))).first()[0] or 0
        shared = self.counts.where(F.col("documents") >= self.min_documents).select("key")
        small = size <= MAX_FILTER_BYTES
        keys = suspect_keys(self._sharded_filters()) if small else line_keys
        suspects = documents.select("doc_id", F.explode(keys("text")).alias("key"))
        hits = (suspects if small else self._suspects_by_shard(suspects)).join(shared, "key")
        dropped = hits.groupBy(F.col("doc_id").alias("hit_doc_id")).agg(F.collect_set("key").alias("hit_keys"))
        joined = documents.join(dropped, documents["doc_id"].eqNullSafe(dropped["hit_doc_id"]), "left")
        rest = without_lines(documents["text"], F.col("hit_keys"))
        kept = [F.col("rest.text").alias("text") if name == "text" else documents[name] for name in documents.columns
                if name not in ("n_lines", "n_dropped")]
        return joined.withColumn("rest", rest).select(*kept, "rest.n_lines", "rest.n_dropped")

    def _sharded_filters(self) -> ShardedFilters:
        return ShardedFilters({row["shard"]: _cells(row["cells"]) for row in self.filters.collect()}, self.shards)

    def _suspects_by_shard(self, lines: DataFrame) -> DataFrame:
        """The lines (doc_id, key) that their shard's filter may hold. Each task reads a filter, then the lines that go with it."""
        part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
        lines = lines.select("doc_id", "key", shard_of("key", self.shards).alias("shard"), part.alias("part"), F.lit(None).cast("binary").alias("cells"))
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        both = lines.unionByName(filters, allowMissingColumns=True).repartition("shard", "part")
        both = both.sortWithinPartitions("shard", "part", F.col("cells").isNull())
        return both.mapInArrow(_held_lines, both.schema).select("doc_id", "key")


def shard_of(key: Column | str, shards: int) -> Column:
    """The last four bytes of a key modulo the number of shards."""
    return (F.conv(F.hex(F.substring(key, 13, 4)), 16, 10).cast("long") % shards).cast("int")


def _held_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, held = None, None
    for batch in batches:
        shards, kept = batch["shard"].to_numpy(), np.zeros(batch.num_rows, bool)
        filters = np.flatnonzero(batch["cells"].is_valid().to_numpy(zero_copy_only=False))
        for start, end in zip([-1, *filters.tolist()], [*filters.tolist(), batch.num_rows], strict=True):
            if start >= 0:
                shard, held = shards[start], ShardedFilters({0: _cells(batch["cells"][start].as_py())}, 1)
            # A shard without a filter has no frequent lines.
            lines = np.arange(start + 1, end)
            lines = lines[shards[lines] == shard]
            if len(lines):
                kept[lines] = held.holds(as_numbers(batch["key"].take(pa.array(lines)).to_pylist()))
        yield batch.filter(pa.array(kept))


def _cells(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint16).reshape(-1, 4).copy()


def _refresh(old: pa.Table, keys: pa.Table) -> pa.Table:
    """Insert the shard's keys that became frequent and delete those that no longer are; build anew when full."""
    shard = (old if old.num_rows else keys)["shard"][0]
    found, frequent, was = (keys[name].to_numpy() for name in ("key", "frequent", "was"))
    numbers, frequent, was = as_numbers(list(found)), frequent.astype(bool), was.astype(bool)
    made = CuckooFilter(_cells(old["cells"][0].as_py())) if old.num_rows else None
    if made:
        made.delete(numbers[was & ~frequent])
    if not made or not made.insert(numbers[frequent & ~was]):
        made = CuckooFilter.for_keys(numbers[frequent])
    return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "cells": pa.array([made.cells.tobytes()], pa.binary())})


def suspect_keys(filters: ShardedFilters):
    """A column function: the keys of a text's lines that the filters may hold."""

    @F.arrow_udf(KEYS)
    def suspects(texts: pa.Array) -> pa.Array:
        found = []
        for piece in _keys(texts):
            held = iter(filters.holds(as_numbers([key for keys in piece for key in keys])).tolist())
            found += [[key for key in keys if next(held)] for keys in piece]
        return pa.array(found, pa.list_(pa.binary()))

    return suspects


@F.arrow_udf(REST)
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The texts without the lines whose keys are listed for them."""
    rows, start = [], 0
    for piece in text_pieces(texts):
        for offset, text in enumerate(piece, start):
            keys, lines = set(dropped[offset].as_py() or ()), text.split(b"\n")
            kept = [line for line in lines if line_key(line) not in keys] if keys else lines
            rest = b"\n".join(kept).decode() if texts[offset].is_valid else None
            rows.append({"text": rest, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        start += len(piece)
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))
