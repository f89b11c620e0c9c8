"""Packaged jobs over a folder with the tables documents, labels and benchmark.

Each takes (spark, source folder) and returns one row per document, but for
`source_audit`, which compares sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.decontamination import is_contaminated, with_benchmark_hits
from rollbook.llm.divergence import source_divergence
from rollbook.llm.language_model import fit_language_model, perplexity, score_documents
from rollbook.llm.lines import LineIndex
from rollbook.llm.minhash import similar_documents
from rollbook.llm.mixing import with_copies, word_count
from rollbook.llm.quality import LEAST_GOOD_SCORE, fit_quality, quality_score
from rollbook.llm.resampling import fit_weights, with_draw
from rollbook.llm.rules import with_quality_rules
from rollbook.llm.secret_scan import secret_spans
from rollbook.llm.sharding import with_shards
from rollbook.llm.simhash import near_duplicates
from rollbook.llm.toxicity import fit_toxicity, toxicity_score
from rollbook.session import remove_made


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Which of `folds` parts a document falls into, by the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    documents, held_out = table(spark, source, "documents"), fold("doc_id", 4) == 2
    model = fit_quality(documents, table(spark, source, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_GOOD_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    documents, held_out = table(spark, source, "documents"), fold("doc_id", 5) == 0
    model = fit_toxicity(documents, table(spark, source, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Line deduplication: what is left of every document without the lines found in ten or more."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    rest = LineIndex.of(documents, min_documents=10).drop_shared_lines(documents)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return rest.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    documents = table(spark, source, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return with_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Credentials and random strings in every document."""
    found = table(spark, source, "documents").select("doc_id", secret_spans()("text").alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")

    base = F.filter("found", lambda span: span["kind"] != "entropy")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document stands in the benchmark, and from which items."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    hits = with_benchmark_hits(documents, table(spark, source, "benchmark"))
    items = F.sha2(F.array_join(F.array_sort("items"), ","), 256)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       items.alias("items_sha256"), is_contaminated().alias("contaminated"))


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(table(spark, source, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    judged = with_quality_rules(table(spark, source, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def even_shards(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = table(spark, source, "documents").select("doc_id", "source", "text", crc.alias("text_crc32"))
    return with_shards(documents, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_probability(spark: SparkSession, source: str) -> DataFrame:
    """Log10 probability of every document under a language model learnt from those not held out."""
    documents, held_out = table(spark, source, "documents").select("doc_id", "text"), fold("doc_id", 7) == 2
    model = fit_language_model(documents.where(~held_out))
    scored = score_documents(documents, model)
    remove_made(spark, model.made)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", perplexity("score", "n_tokens").alias("perplexity"))


def source_audit(spark: SparkSession, source: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one apart."""
    return source_divergence(table(spark, source, "documents"))


def benchmark_like_draw(spark: SparkSession, source: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark; the others have no rank."""
    documents = table(spark, source, "documents")
    weigh = fit_weights(documents, table(spark, source, "benchmark"))
    return with_draw(documents.select("doc_id", weigh("text").alias("weighed")), percent=25)


def similar_shingle_sets(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first of each is kept."""
    found = similar_documents(table(spark, source, "documents").select("doc_id", "text"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
