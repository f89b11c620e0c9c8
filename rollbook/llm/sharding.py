"""Shards of even size by a k-d tree over the documents' metadata.

Starting from one node with all texts, every node of several shards is split
along the dimension in which its texts lie widest apart (length, first id,
source), at the median weighted by bytes, or wherever its shards divide. Shards
hold neighbours, then: documents of like length and source that came together.

Nodes with many texts are split on the cluster. Medians are found by
histograms: tasks add up bytes by bin, and the bin with the median is divided
again until bins are finer than texts. As soon as a node has few enough texts,
one task finishes everything below it.

Equal texts share a shard and form one point. Points of over a twentieth of a
shard would upset the medians, so they are dealt out first, the largest to the
emptiest shard, and the tree fills up the rest; only a group of copies larger
than a whole shard is taken apart. Sizes count a byte for each document besides
its text, so null and empty texts are spread as well. Ids may be numbers or
text. Columns named like the added ones are replaced, all others are kept.
"""

from __future__ import annotations

from heapq import heapreplace
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.numbering import with_offsets
from rollbook.session import materialise

DIMENSIONS = ["length", "first_id", "origin"]

#: Texts below a node that one task can finish.
TASK_TEXTS = 400_000

#: Bins of all nodes of a level together, and parts of a node's range that can be told apart.
BINS, FINEST = 1 << 18, 1 << 30

#: Parts in which a shard's documents are numbered.
PARTS = 32


def document_size(text: Column | str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def unit_hash(*columns: Column | str) -> Column:
    """A number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _points(rows: DataFrame) -> DataFrame:
    """One point for each text: its documents' bytes, and dimensions that nearly range from 0 to 1."""
    first_id = unit_hash(F.min("doc_id")) if dict(rows.dtypes)["doc_id"] == "string" else F.min("doc_id").cast("double")
    points = rows.groupBy("text_key").agg(
        F.sum("size").alias("bytes"), F.log2(F.max("size")).alias("length"), first_id.alias("first_id"),
        unit_hash(F.min("source")).alias("origin"))
    ends = points.agg(*(end(name) for name in DIMENSIONS for end in (F.min, F.max))).first()
    for place, name in enumerate(DIMENSIONS):
        low, high = ends[2 * place] or 0.0, ends[2 * place + 1] or 0.0
        scaled = (F.coalesce(name, F.lit(low)) - low) / ((high - low) or 1.0)
        points = points.withColumn(name, scaled + unit_hash("text_key", F.lit(place)) / 1000)  # sets texts with equal values apart
    return materialise(rows.sparkSession, points, "texts")


def _cuts(points: DataFrame, shares: dict[int, float]) -> dict[int, tuple[int, float]]:
    """For each node, the axis and the place that leave the given share of its bytes below."""
    spark = points.sparkSession
    bins = max(BINS // len(shares), 16)
    widths = [F.struct((F.max(name) - F.min(name)).alias("width"), F.lit(place).alias("axis"), F.min(name).alias("low"))
              for place, name in enumerate(DIMENSIONS)]
    shapes = points.groupBy("node").agg(F.greatest(*widths).alias("widest"), F.sum("bytes").alias("bytes"))
    cuts = {row["node"]: (row["widest"]["axis"], row["widest"]["low"], row["widest"]["width"] * (1 + 1e-9) + 1e-12, row["bytes"] * shares[row["node"]])
            for row in shapes.collect()}
    told_apart = 1
    while told_apart < FINEST:
        table = spark.createDataFrame([(node, *cut) for node, cut in cuts.items()], "node long, axis int, low double, width double, wanted double")
        place = F.floor((F.array(*DIMENSIONS)[F.col("axis")] - F.col("low")) / F.col("width") * bins)
        held = points.join(F.broadcast(table), "node").groupBy("node", place.alias("bin")).agg(F.sum("bytes").alias("bytes"))
        filled = {}
        for node, place, size in held.where(F.col("bin").between(0, bins - 1)).collect():
            filled.setdefault(node, []).append((place, size))
        for node, sizes in filled.items():
            axis, low, width, wanted = cuts[node]
            for place, size in sorted(sizes):
                if wanted <= size:
                    break
                wanted -= size
            cuts[node] = axis, low + place * width / bins, width / bins, wanted
        told_apart *= bins
    return {node: (axis, low + width / 2) for node, (axis, low, width, _) in cuts.items()}


def finish_tree(places: np.ndarray, sizes: np.ndarray, filled: list[float], first: int, last: int) -> np.ndarray:
    """The shard of each point of a node with shards first to last - 1; `filled` adds up the room before each shard."""
    shards, waiting = np.full(len(sizes), first), [(np.arange(len(sizes)), first, last)]
    while waiting:
        own, first, last = waiting.pop()
        shards[own] = first
        if last - first < 2 or not len(own):
            continue
        middle = (first + last) // 2
        axis = np.ptp(places[own], axis=0).argmax()
        own = own[np.argsort(places[own, axis], kind="stable")]
        below = np.cumsum(sizes[own])
        wanted = below[-1] * (filled[middle] - filled[first]) / max(filled[last] - filled[first], 1e-9)
        cut = int(np.searchsorted(below - sizes[own] / 2, wanted))
        waiting += [(own[:cut], first, middle), (own[cut:], middle, last)]
    return shards


def tree_leaves(points: DataFrame, room: list[float]) -> DataFrame:
    """Rows (text_key, shard) for all points, where shard i has room for its share of the bytes."""
    spark, filled = points.sparkSession, [0.0, *accumulate(room)]
    points, nodes = points.withColumn("node", F.lit(1).cast("long")), {1: (0, len(room))}
    while True:
        counts = points.groupBy("node").count().where(F.col("count") > TASK_TEXTS)
        splits = {row["node"]: nodes[row["node"]] for row in counts.collect() if nodes[row["node"]][1] - nodes[row["node"]][0] > 1}
        if not splits:
            break
        middles = {node: (first + last) // 2 for node, (first, last) in splits.items()}
        shares = {node: (filled[middles[node]] - filled[first]) / max(filled[last] - filled[first], 1e-9)
                  for node, (first, last) in splits.items()}
        cuts = _cuts(points.where(F.col("node").isin(list(splits))), shares)
        table = spark.createDataFrame([(node, *cut) for node, cut in cuts.items()], "node long, axis int, cut double")
        above = F.array(*DIMENSIONS)[F.col("axis")] >= F.col("cut")
        child = F.when(F.col("cut").isNull(), F.col("node")).otherwise(2 * F.col("node") + above.cast("long"))
        points = points.join(F.broadcast(table), "node", "left").withColumn("node", child).drop("axis", "cut")
        points = materialise(spark, points, "tree-level")
        for node, (first, last) in splits.items():
            del nodes[node]
            nodes |= {2 * node: (first, middles[node]), 2 * node + 1: (middles[node], last)}

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("text_key")  # rows come in any order, results shouldn't depend on it
        places = np.stack([table[name].to_numpy() for name in DIMENSIONS], axis=1)
        shards = finish_tree(places, table["bytes"].to_numpy(), filled, *nodes[table["node"][0].as_py()])
        return pa.table({"text_key": table["text_key"], "shard": pa.array(shards, pa.int32())})

    return points.groupBy("node").applyInArrow(finish, "text_key long, shard int")


def with_shards(documents: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """Add size, shard and slot (the document's number within its shard) to documents.

    There are `shards` shards, or as many as it takes to come near `target_bytes`.
    """
    spark = documents.sparkSession
    names = [name for name in documents.columns if name not in ("size", "shard", "slot")]
    rows = documents.select("doc_id", "source", document_size("text").alias("size"), F.xxhash64("text").alias("text_key"))
    rows = materialise(spark, rows, "sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    even = total / shards
    points = _points(rows)
    large = [row["text_key"] for row in points.where(F.col("bytes") > even).select("text_key").collect()]  # under `shards`
    own = F.when(F.col("text_key").isin(large), F.xxhash64("text_key", "doc_id")).otherwise(F.col("text_key"))
    if large:
        points = _points(rows.withColumn("text_key", own))
    heavy = F.col("bytes") > even / 20
    filled, placed = [(0, shard) for shard in range(shards)], []
    for row in points.where(heavy).orderBy(F.desc("bytes"), "text_key").select("text_key", "bytes").collect():  # under 20 * shards
        held, shard = filled[0]
        heapreplace(filled, (held + row["bytes"], shard))
        placed.append((row["text_key"], shard))
    room = [max(even - held, 0.0) for held, _ in sorted(filled, key=itemgetter(1))]
    leaves = tree_leaves(points.where(~heavy), room)
    leaves = leaves.unionByName(spark.createDataFrame(placed, "text_key long, shard int"))
    keyed = documents.select(F.struct(*names).alias("document"), document_size("text").alias("size"), "doc_id", F.xxhash64("text").alias("text_key"))
    keyed = keyed.withColumn("text_key", own) if large else keyed
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(PARTS))
    sharded = keyed.join(leaves, "text_key").withColumn("part", part)
    return with_offsets(sharded, ["shard"], "part", [F.col("doc_id")], "slot").select("document.*", "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its documents in order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
