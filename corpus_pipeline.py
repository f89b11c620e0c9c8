"""From raw documents to training shards.

Each stage takes (spark, documents, source folder) and returns the documents
that go on; the last one adds the shard, the place in it and the size of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.decontamination import remove_documents
from rollbook.llm.mixing import mix_sources
from rollbook.llm.quality import LEAST_GOOD_SCORE, fit_quality, quality_score
from rollbook.llm.queries import table
from rollbook.llm.sharding import with_shards
from rollbook.llm.simhash import remove_near_duplicates
from rollbook.session import materialise, remove_made

SHARD_BYTES = 64 << 20


def keep_good(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Drop documents that the quality classifier doesn't count as good."""
    model = fit_quality(documents, table(spark, source, "labels"))
    return documents.where(quality_score("text", model) >= LEAST_GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return remove_near_duplicates(documents)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    return remove_documents(documents, table(spark, source, "benchmark"))


def mix(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target weights."""
    return mix_sources(documents)


def shard(spark: SparkSession, documents: DataFrame, source: str) -> DataFrame:
    """Give each document a shard of about SHARD_BYTES."""
    return with_shards(documents, target_bytes=SHARD_BYTES)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a source folder, each written before the next reads it.

    What a stage wrote is removed once the next one has read it; the last is left for the result.
    """
    documents, read = table(spark, source, "documents"), []
    for _, stage in STAGES[:-1]:
        written: list[str] = []
        documents = materialise(spark, stage(spark, documents, source), "pipeline-stage", written)
        remove_made(spark, read)
        read = written
    return STAGES[-1][1](spark, documents, source)
