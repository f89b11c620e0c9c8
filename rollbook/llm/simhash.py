"""Near-duplicate documents by SimHash.

A document's fingerprint has those of 64 bits set that over half of its hashed
word shingles have set. Documents whose fingerprints differ in few bits are
linked, and linked documents form components.

Close fingerprints are found by a self-join of binary tries. The 64 bits are
cut into blocks; of two fingerprints within the error budget, some choice of
blocks is equal, so fingerprints are dealt out by each choice of blocks and
every group is one trie. Pairs of trie nodes are followed downwards together,
the bits in which they differ are added up, and a pair is left as soon as it
exceeds the budget. Each task returns the groups it found as stars around a
member, never as pairs, and the stars are joined into components.

Equal fingerprints are joined before, so large groups of copies cost no more
than single documents. Null and empty texts have fingerprint 0 and are linked
like others. Every row is a document of its own, also where doc_ids repeat or
are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.llm.words import text_pieces
from rollbook.session import materialise

SHINGLE, MAX_BITS = 4, 4

#: Blocks that fingerprints of a group have in common. More blocks make more and smaller groups.
SHARED_BLOCKS = 2

#: Node pairs with at most so many leaf pairs below them are compared leaf by leaf.
_FEW = 256
_AT_ONCE = 1 << 14


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """SimHash of the runs of `size` words in a text, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate((len(word) + 1 for word in words), initial=0))
    size = min(size, len(words))
    hashes = np.fromiter((digest(joined[start : end - 1], 42) for start, end in zip(ends, ends[size:], strict=False)),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(size: int = SHINGLE):
    """A column function: the fingerprint of a text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, size) for piece in text_pieces(texts) for text in piece]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return column


def _leaf_pairs(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) with i in start_a:stop_a and j in start_b:stop_b of each row of `ranges`."""
    start_a, stop_a, start_b, stop_b = ranges.T
    width = stop_b - start_b
    sizes = (stop_a - start_a) * width
    row = np.repeat(np.arange(len(ranges)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return start_a[row] + place // width[row], start_b[row] + place % width[row]


def trie_self_join(values: np.ndarray, bounds: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose values differ in at most `budget` bits, within each group bounds[i]:bounds[i + 1].

    Values ascend within a group, so a trie node is a range of positions, and
    the ones before a position tell where its children part.
    """
    groups = np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:]], axis=1)
    waiting = [(0, groups, np.zeros(len(groups), np.int64))]
    while waiting:
        depth, nodes, errors = waiting.pop()
        if len(nodes) > _AT_ONCE:
            waiting += [(depth, nodes[_AT_ONCE:], errors[_AT_ONCE:])]
            nodes, errors = nodes[:_AT_ONCE], errors[:_AT_ONCE]
        few = ((nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= _FEW) | (depth == 64)
        first, second = _leaf_pairs(nodes[few])
        near = (first < second) & (np.bitwise_count(values[first] ^ values[second]) <= budget)
        if near.any():
            yield first[near], second[near]
        nodes, errors = nodes[~few], errors[~few]
        if not len(nodes):
            continue
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1)))).astype(np.int64)
        start_a, stop_a, start_b, stop_b = nodes.T
        middle_a, middle_b = stop_a - ones[stop_a] + ones[start_a], stop_b - ones[stop_b] + ones[start_b]
        zero_a, one_a, zero_b, one_b = (start_a, middle_a), (middle_a, stop_a), (start_b, middle_b), (middle_b, stop_b)
        apart = start_a != start_b  # a node beside itself would give its children's pair twice
        children = [(zero_a, zero_b, 0, True), (one_a, one_b, 0, True), (zero_a, one_b, 1, True), (one_a, zero_b, 1, apart)]
        below, added = [], []
        for (a, a_stop), (b, b_stop), step, wanted in children:
            kept = (a < a_stop) & (b < b_stop) & (errors + step <= budget) & wanted
            below.append(np.stack([a, a_stop, b, b_stop], axis=1)[kept])
            added.append(errors[kept] + step)
        waiting.append((depth + 1, np.concatenate(below), np.concatenate(added)))


def _stars(values: np.ndarray, bounds: np.ndarray, budget: int) -> np.ndarray:
    """For each position, one that stands for all it is linked with."""
    roots = np.arange(len(values))
    for first, second in trie_self_join(values, bounds, budget):
        while True:
            a, b = roots[first], roots[second]
            apart = a != b
            if not apart.any():
                break
            first, second = first[apart], second[apart]
            np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def block_masks(budget: int, shared: int = SHARED_BLOCKS) -> list[int]:
    """For each choice of `shared` of budget + shared blocks of the 64 bits, a mask of their bits, as signed numbers."""
    edges = np.linspace(0, 64, budget + shared + 1).astype(int).tolist()
    blocks = [(1 << stop) - (1 << start) for start, stop in zip(edges, edges[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(blocks, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(distinct: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within the error budget."""
    keys = [F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
            for number, mask in enumerate(block_masks(budget))]
    dealt = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        values, shared = (table[name].to_numpy().view(np.uint64) for name in ("fingerprint", "shared"))
        choice = table["choice"].to_numpy()
        order = np.lexsort((values, shared, choice))
        values, shared, choice = values[order], shared[order], choice[order]
        new = (shared[1:] != shared[:-1]) | (choice[1:] != choice[:-1])
        roots = _stars(values, np.concatenate(([0], np.flatnonzero(new) + 1, [len(values)])), budget)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.RecordBatch.from_arrays([pa.array(values[part].view(np.int64)) for part in (linked, roots[linked])], ["a", "b"])

    return dealt.repartition("choice", "shared").mapInArrow(join, "a long, b long").distinct()


def _with_components(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Add to distinct fingerprints the component each belongs to, named by one of its fingerprints."""
    links = materialise(distinct.sparkSession, linked_fingerprints(distinct, max_bits), "fingerprint-links")
    roots = connected_components(links)
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    return rooted.withColumn("component", F.coalesce("component", "fingerprint")).drop("node")


def near_duplicates(documents: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each document; a component is named by its smallest doc_id."""
    marked = documents.select("doc_id", fingerprints(size)("text").alias("fingerprint"))
    marked = materialise(documents.sparkSession, marked, "fingerprints")
    rooted = _with_components(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), max_bits)
    names = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(documents: DataFrame, size: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, unchanged: the one with the smallest doc_id, or any of those if several have it.

    Rows are numbered and written with their numbers, as ids may repeat or be
    null. A row without an id is kept only where no other of its component has one.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), fingerprints(size)("text").alias("fingerprint"),
                                F.struct("*").alias("document"))
    numbered = materialise(documents.sparkSession, numbered, "numbered-documents")
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row")
    rooted = _with_components(numbered.groupBy("fingerprint").agg(F.min(place).alias("first")), max_bits)
    first = rooted.groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return numbered.join(first, "row", "left_semi").select("document.*")
