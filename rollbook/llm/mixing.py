"""Mix sources to target weights by repeating documents.

Each source has a weight and a size in words. The mix is as large as the
sources together, shared out by weight; a target stops at `max_repeats` times
its source's size, and what is over goes to the others by weight until none is
above. A document is taken floor(rate) times, where the rate is its source's
target over its size, and once more with the chance of the rate's fraction,
decided by a hash of its id. Of a few hash seeds, each source uses the one
whose words come closest to its target, so reruns agree.

Documents without a source form a source of their own, last in order. Null and
empty texts have size 0. Rows with equal ids and sources are taken equally
often. `with_copies` replaces columns named like those it adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.numbering import with_rank
from rollbook.session import materialise

SEEDS = 16

#: More sources than this are joined by a shuffle instead of being sent to all tasks.
MAX_SENT_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def chance(seed: Column | int) -> Column:
    """A number from 0 up to 1 that depends on the document's id and a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), seed), 11) / F.lit(float(1 << 53))


def with_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's target to (source, source_size, weight)."""
    limit = max_repeats * F.col("source_size")
    per_weight, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = limit <= F.col("weight") * per_weight
        held, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        share = (total - (held or 0)) / free if free else per_weight
        if share <= per_weight:
            break
        per_weight = share
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * per_weight))


def with_copies(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add size, source_size, target and copies to documents; sources in order of their names take the weights in turn.

    `documents` may have its words counted already, in a column size.
    """
    spark = documents.sparkSession
    if "size" not in documents.columns:
        documents = documents.withColumn("size", word_count("text"))
    documents = documents.drop("source_size", "target", "copies")
    sizes = materialise(spark, documents.select("doc_id", "source", "size"), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_rank(sources, F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.col("rank") % len(weights)).cast("int")]
    targets = with_targets(materialise(spark, ranked.withColumn("weight", turn), "sources"), max_repeats)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    small = targets.count() <= MAX_SENT_SOURCES
    fraction = F.col("rate") - F.floor("rate")

    def joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
        sources = sources.withColumnRenamed("source", "of_source")
        matched = rows["source"].eqNullSafe(sources["of_source"])
        return rows.join(F.broadcast(sources) if small else sources, matched).drop("of_source")

    extra = [F.sum(F.when(chance(seed) < fraction, F.col("size")).otherwise(0)).alias(f"extra_{seed}") for seed in range(SEEDS)]
    tried = joined(sizes, targets).groupBy("source", "source_size", "target", "rate").agg(*extra)
    missed = [F.struct(F.abs(F.floor("rate") * F.col("source_size") + F.col(f"extra_{seed}") - F.col("target")), F.lit(seed).alias("seed"))
              for seed in range(SEEDS)]
    chosen = materialise(spark, tried.select("source", "source_size", "target", "rate", F.least(*missed)["seed"].alias("seed")), "rates")
    copies = F.floor("rate") + (chance(F.col("seed")) < fraction).cast("long")
    return joined(documents, chosen).withColumn("copies", copies).drop("rate", "seed")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all the columns it had."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "source", word_count("text").alias("size"))
    taken = with_copies(rows, weights, max_repeats).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
