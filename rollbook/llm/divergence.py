"""How the sources of each language differ in the words they use.

A count vectoriser turns documents into sparse vectors of exact counts: each
language has a vocabulary of the terms found in at least `min_documents` of its
documents, however many there are. Vectors are added up by source, and sources
are compared in every kept term by their smoothed shares, in parts per billion.

Terms are known by a 64-bit hash of the language and the term, which is all
that tasks need of the vocabulary. It is sent to them in slices of at most
`max_terms` terms; each further slice reads the texts once more.

Null texts, languages and sources count as ''. Repeated rows count each time. A
source without a kept term is compared by its smoothing alone; without any kept
term all values are 0. All sums are of whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.words import Words, mix, text_pieces
from rollbook.session import materialise

#: Terms are runs of letters a to z and of bytes outside ASCII; these are the bytes between them.
NOT_IN_TERMS = bytes(byte for byte in range(128) if not chr(byte).islower())

SMOOTHING = 5
BILLION = 1_000_000_000

#: Shares that one task compares at a time.
BLOCK_CELLS = 1 << 18


class CountVectors:
    """The distinct terms of each text with their counts, sorted by text and key.

    texts, keys, counts: position of the text, key and count of each. places:
    where among `words` the term occurs.
    """

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.words = Words(texts, NOT_IN_TERMS)
        tags = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
        text_of = self.words.text_of
        keys = mix(self.words.hashes() + tags[text_of]) if len(self.words) else np.zeros(0, np.uint64)
        order = np.lexsort((keys, text_of))
        keys, text_of = keys[order], text_of[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1])
        first = np.flatnonzero(new)
        self.texts, self.keys, self.places = text_of[first], keys[first], order[first]
        self.counts = np.diff(np.append(first, len(keys)))


def fit_vocabulary(documents: DataFrame, min_documents: int) -> DataFrame:
    """Rows (key, lang, term) for the terms found in at least `min_documents` documents of their language."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for piece in text_pieces(batch.column(1)):
                own, langs = langs[: len(piece)], langs[len(piece) :]
                vectors = CountVectors(piece, own)
                keys, first, documents = np.unique(vectors.keys, return_index=True, return_counts=True)
                terms = [vectors.words.word(place) for place in vectors.places[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array([own[text] for text in vectors.texts[first].tolist()], pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(documents)], ["key", "lang", "term", "documents"])

    terms = documents.select("lang", "text").mapInArrow(found, "key long, lang string, term string, documents long")
    return terms.groupBy("key", "lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).drop("documents")


def count_vectors(kept: np.ndarray) -> Callable[..., Column]:
    """A column function from a language and a text to its sparse vector: the (key, count) of each kept term."""

    @F.arrow_udf("array<struct<key: long, count: long>>")
    def vectors(langs: pa.Array, texts: pa.Array) -> pa.Array:
        langs, lists = langs.to_pylist(), []
        for piece in text_pieces(texts):
            own, langs = langs[: len(piece)], langs[len(piece) :]
            found = CountVectors(piece, own)
            place = np.minimum(np.searchsorted(kept, found.keys), max(len(kept) - 1, 0))
            held = kept[place] == found.keys if len(kept) else np.zeros(len(place), bool)
            cells = pa.StructArray.from_arrays([pa.array(found.keys[held].view(np.int64)), pa.array(found.counts[held])], ["key", "count"])
            ends = np.searchsorted(found.texts[held], np.arange(len(piece) + 1))
            lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), cells))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.struct([("key", pa.int64()), ("count", pa.int64())])))

    return vectors


def source_counts(documents: DataFrame, vocabulary: DataFrame, max_terms: int) -> DataFrame:
    """Rows (lang, source, key, count): the sum of each source's vectors."""
    sums, slices = [], vocabulary.count() // max_terms + 1
    for part in range(slices):
        own = vocabulary.where(F.pmod("key", F.lit(slices)) == part).select("key").toArrow()["key"].to_numpy()
        vector = count_vectors(np.sort(own.view(np.uint64)))("lang", "text")
        cells = documents.select("lang", "source", F.explode(vector).alias("cell"))
        total = cells.groupBy("lang", "source", "cell.key").agg(F.sum("cell.count").alias("count"))
        sums.append(materialise(documents.sparkSession, total, "source-counts"))
    return reduce(DataFrame.unionByName, sums)


def smoothed_share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(a billion times the smoothed share), in exact decimals as products can exceed 64 bits."""
    count, total, terms = (F.col(value) if isinstance(value, str) else value for value in (count, total, terms))
    above = (count + SMOOTHING).cast("decimal(20, 0)") * F.lit(BILLION).cast("decimal(10, 0)")
    below = F.nullif(total + SMOOTHING * terms, F.lit(0)).cast("decimal(20, 0)")
    return F.coalesce(F.call_function("div", above, below), F.lit(0)) + 1


def _compare_block(table: pa.Table) -> pa.Table:
    """Summed differences between all sources in one block of a language's terms; rows without a key hold the share of absent terms."""
    sources, shares = table["source"].to_pandas(), table["share"].to_numpy()
    absent = table["key"].is_null().to_numpy()
    names = sources[absent].to_numpy()
    row = {name: place for place, name in enumerate(names)}
    keys, column = np.unique(table["key"].drop_null().to_numpy(), return_inverse=True)
    matrix = np.repeat(shares[absent][:, None], len(keys), axis=1)
    matrix[sources[~absent].map(row).to_numpy(np.int64), column] = shares[~absent]
    values = np.stack([np.abs(matrix - own).sum(axis=1) for own in matrix])
    first, second = np.nonzero(~np.eye(len(names), dtype=bool))
    langs = pa.array([table["lang"][0].as_py()] * len(first), pa.string())
    return pa.table({"lang": langs, "source": pa.array(names[first], pa.string()), "item": pa.array(names[second], pa.string()), "value": values[first, second]})


def source_distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Rows (lang, source, item, value): the summed differences of a source to each other one of its language.

    Only terms that a source has are sent, dealt into blocks; absent ones all have the same share.
    """
    blocks = (F.col("n_terms") * F.col("n_sources") / BLOCK_CELLS).cast("int") + 1
    present = shares.select("lang", "source", "key", "share", F.pmod("key", blocks).cast("int").alias("block"))
    absent = sources.select("lang", "source", F.lit(None).cast("long").alias("key"), smoothed_share(F.lit(0), "total", "n_terms").alias("share"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    compared = present.unionByName(absent).groupBy("lang", "block").applyInArrow(_compare_block, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50, max_terms: int = 8_000_000) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part 'pair': the source's distance to each other source of the language.
    Part 'term': the terms that it uses most above the language's share, at most
    `top_terms`. Ranks start at 1 in each part, by falling value, then by item.
    """
    spark = documents.sparkSession
    documents = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    vocabulary = materialise(spark, fit_vocabulary(documents, min_documents), "vocabulary")
    counts = source_counts(documents, vocabulary, max_terms)

    usual = counts.groupBy("lang", "key").agg(F.sum("count").alias("lang_count"))
    langs = usual.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = documents.select("lang", "source").distinct()
    sources = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = sources.join(sources.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
    sources = materialise(spark, sources, "source-totals")
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", smoothed_share("count", "total", "n_terms"))

    by_source = Window.partitionBy("lang", "source")
    above = shares.join(usual, ["lang", "key"])
    above = above.withColumn("value", F.col("share") - smoothed_share("lang_count", "lang_total", "n_terms")).where("value > 0")
    above = above.withColumn("place", F.rank().over(by_source.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    terms = above.join(vocabulary, ["lang", "key"]).select("lang", "source", F.col("term").alias("item"), "value")

    rank = F.row_number().over(by_source.orderBy(F.desc("value"), "item"))
    pairs, terms = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
                    for part, rows in (("pair", source_distances(sources, shares)), ("term", terms)))
    return pairs.unionByName(terms.where(F.col("rank") <= top_terms))
