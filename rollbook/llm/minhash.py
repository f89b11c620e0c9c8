"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each document gets a HyperMinHash sketch of its set of shingles. A shingle's
hash chooses one of 128 buckets; a bucket keeps its smallest hash as a register
of 16 bits, the number of leading zeros and the ten bits after the first one.
Empty buckets borrow from others in an order fixed for each bucket, so sketches
of short texts are full as well. Four registers make a band.

Sets that share a band are candidates. At the least similarity of 0.8, a pair
shares none of the 32 bands once in 20 million times. Candidates are confirmed
on their full sets in two steps, and no list of all pairs is ever made:

1. Each set is compared with one other of its band, unless their estimated
   similarity is far too low. This joins nearly all groups.
2. Only bands whose sets still lie in different groups are compared in full,
   inside tasks that receive a bounded number of shingles; larger bands are cut
   into blocks, and each pair of blocks is a task.

Equal sets are joined before, so copies cost no more than one document. Texts
without words have no shingles and are linked with nothing. Shingles are known
by 64-bit hashes. Every row is a document of its own, also where ids repeat.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from rollbook.llm.components import connected_components
from rollbook.llm.words import Words, text_pieces
from rollbook.session import materialise

SHINGLE, LEAST_PERCENT = 5, 80
BUCKET_BITS, MANTISSA_BITS, BAND = 7, 10, 4
BUCKETS = 1 << BUCKET_BITS

#: Estimates further below the least similarity than this are not confirmed in the first step.
ESTIMATE_MARGIN = 0.15

#: Shingles of one block; a task holds two blocks.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of `size` words; a text of fewer words is one run."""
    words = Words(texts)
    bounds, longest = words.bounds.tolist(), int(words.counts.max(initial=0))
    runs = {length: words.window_hashes(length) for length in range(1, min(size, longest) + 1)}
    sets = []
    for start, stop in zip(bounds, bounds[1:], strict=False):
        length = min(size, stop - start)
        sets.append(np.unique(runs[length][start : stop - length + 1]) if length else np.zeros(0, np.uint64))
    return sets


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bucket, the place of every other one in the order in which it borrows; its own comes first."""
    places = np.random.default_rng(20240602).random((BUCKETS, BUCKETS)).argsort(axis=1).astype(np.int16) + 1
    np.fill_diagonal(places, 0)
    return places


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set of sorted hashes, four to a 64-bit number."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    rest = hashes[first] << np.uint64(BUCKET_BITS)
    # Doubles hold the position of the first one as exponent and the bits after it as mantissa.
    mantissa, exponent = np.frexp(rest.astype(float) + 1)
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint64)
    kept = (zeros << np.uint64(MANTISSA_BITS)) | np.minimum((mantissa * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1).astype(np.uint64)
    if len(first) < BUCKETS:
        kept = kept[_lenders()[:, buckets[first]].argmin(axis=1)]
    return kept.astype(np.uint16).view(np.uint64)


def sketches(size: int):
    """A column function: a text's n_shingles, the digest of its set, and its sketch (null without shingles)."""

    @F.arrow_udf("struct<n_shingles: long, digest: binary, bands: array<long>>")
    def column(texts: pa.Array) -> pa.Array:
        sets = [found for piece in text_pieces(texts) for found in _sketched(piece, size)]
        numbers, digests, bands = zip(*sets, strict=True) if sets else ((), (), ())
        arrays = [pa.array(numbers, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(arrays, ["n_shingles", "digest", "bands"])

    return column


def _sketched(texts: list[bytes], size: int) -> list[tuple]:
    return [(len(found), xxhash.xxh128_digest(found.tobytes()), registers(found).view(np.int64)) if len(found) else (0, None, None)
            for found in shingle_sets(texts, size)]


def shingles(size: int):
    """A column function: the hashes of a text's distinct shingles."""

    @F.arrow_udf(ArrayType(LongType()))
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([found.view(np.int64) for piece in text_pieces(texts) for found in shingle_sets(piece, size)], pa.list_(pa.int64()))

    return column


def chance_collision(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The chance that registers of unrelated sets of a and b shingles are equal.

    Smallest hashes are exponentially distributed. Their densities are
    multiplied and summed over the cells of equal width behind each number of leading zeros.
    """
    a, b = (np.maximum(values / BUCKETS, 1.0)[:, None] for values in (a, b))
    upper = 2.0 ** -np.arange(64 - BUCKET_BITS)
    width = upper / 2 / (1 << MANTISSA_BITS)
    return (width * a * b / (a + b) * (np.exp(-(a + b) * upper / 2) - np.exp(-(a + b) * upper))).sum(axis=1)


def estimated_similarity():
    """A column function of two sketches and their numbers of shingles: their similarity, corrected for chance collisions."""

    @F.arrow_udf("double")
    def column(bands_a: pa.Array, bands_b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        first, second = (bands.flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for bands in (bands_a, bands_b))
        chance = chance_collision(n_a.to_numpy(), n_b.to_numpy())
        return pa.array(((first == second).mean(axis=1) - chance) / (1 - chance))

    return column


def _is_similar(common: Column, n_a: Column, n_b: Column, least_percent: int) -> Column:
    return 100 * common >= least_percent * (n_a + n_b - common)


def _links_within(least_percent: int):
    """Links between groups in a table of (set, component, shingles): each set outside the largest group is held against all others."""

    def join(table: pa.Table) -> pa.Table:
        sets, groups = table["set"].to_numpy(), table["component"].to_numpy()
        shingles = table["shingles"].combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        values = shingles.flatten().to_numpy()
        order = np.argsort(values, kind="stable")
        owners, values = np.repeat(np.arange(len(sets)), sizes)[order], values[order]
        starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        widths = np.diff(np.append(starts, len(values)))
        # For each set, the shingles that others have too, as places in `starts`.
        shared = np.repeat(np.where(widths > 1, np.arange(len(starts)), -1), widths)
        by_set = np.argsort(owners, kind="stable")
        by_set = by_set[shared[by_set] >= 0]
        bounds = np.searchsorted(owners[by_set], np.arange(len(sets) + 1))
        known, number = np.unique(groups, return_counts=True)
        links, wanted = [], groups != known[number.argmax()]
        for own in np.flatnonzero(wanted).tolist():
            held = shared[by_set[bounds[own] : bounds[own + 1]]]
            spots = np.arange(widths[held].sum()) + np.repeat(starts[held] - np.cumsum(widths[held]) + widths[held], widths[held])
            overlap = np.bincount(owners[spots], minlength=len(sets))
            near = (100 * overlap >= least_percent * (sizes + sizes[own] - overlap)) & (groups != groups[own])
            _, first = np.unique(groups[near], return_index=True)  # one link to each group is enough
            links += [(sets[own], other) for other in sets[near][first].tolist()]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return join


def linked_sets(sets: DataFrame, texts: DataFrame, size: int, least_percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets.

    sets: rows (set, text_key, n_shingles, bands). texts: rows (text_key, text) with the text of every set.
    """
    spark = sets.sparkSession
    banded = sets.select("set", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.min("set").alias("least"), F.count("*").alias("n_sets")).where("n_sets > 1").drop("n_sets")
    members = materialise(spark, banded.join(shared, ["band", "key"]), "band-members")
    candidates = sets.select("set", "text_key").join(members.select("set").distinct(), "set")
    full = texts.join(candidates, "text_key").groupBy("text_key", "set").agg(F.first("text").alias("text"))
    full = materialise(spark, full.select("set", shingles(size)("text").alias("shingles")), "shingle-sets")

    near = members.where("set <> least").select(F.col("least").alias("a"), F.col("set").alias("b")).distinct()
    of = {name: sets.select(F.col("set").alias(name), F.col("bands").alias(f"bands_{name}"), F.col("n_shingles").alias(f"n_{name}")) for name in "ab"}
    estimate = estimated_similarity()("bands_a", "bands_b", "n_a", "n_b")
    near = near.join(of["a"], "a").join(of["b"], "b").where(estimate >= least_percent / 100 - ESTIMATE_MARGIN).select("a", "b", "n_a", "n_b")
    for name in "ab":
        near = near.join(full.select(F.col("set").alias(name), F.col("shingles").alias(f"shingles_{name}")), name)
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    links = near.where(_is_similar(overlap, F.col("n_a"), F.col("n_b"), least_percent)).select("a", "b")
    links = materialise(spark, links, "set-links")

    grouped = members.drop("least").join(connected_components(links), F.col("set") == F.col("node"), "left").drop("node")
    grouped = grouped.withColumn("component", F.coalesce("component", "set")).join(sets.select("set", "n_shingles"), "set")
    open_bands = grouped.groupBy("band", "key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum("n_shingles").alias("held"))
    open_bands = open_bands.where("least < most").select("band", "key", F.ceil(F.col("held") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    dealt = grouped.drop("n_shingles").join(open_bands, ["band", "key"]).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set", "component")
    late = dealt.join(full, "set").groupBy("band", "key", "low", "high").applyInArrow(_links_within(least_percent), "a long, b long")
    return links.unionByName(materialise(spark, late.distinct(), "late-links"))


def similar_documents(documents: DataFrame, size: int = SHINGLE, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each document; a component is named by its smallest doc_id."""
    spark, text_key = documents.sparkSession, F.md5(F.col("text").cast("binary"))
    marked = documents.select("doc_id", text_key.alias("text_key"), sketches(size)("text").alias("sketch")).select("doc_id", "text_key", "sketch.*")
    marked = materialise(spark, marked, "sketches")
    sets = marked.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles"), F.min("bands").alias("bands"))
    sets = materialise(spark, sets.withColumn("set", F.monotonically_increasing_id()), "distinct-sets")
    links = linked_sets(sets, documents.select(text_key.alias("text_key"), "text"), size, least_percent)
    grouped = sets.select("set", "digest", "first_id").join(connected_components(links), F.col("set") == F.col("node"), "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("digest", "component_id")
    return marked.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
