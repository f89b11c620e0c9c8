"""Draw documents as if they came from a target collection, by importance resampling.

Words and runs of words are features, hashed into buckets. A bucket's gain is
the logarithm of how much more often it occurs in the target than in the
documents; a document's weight is the mean gain of its features. Weights and a
Gumbel-distributed number from each document's id are added up, and the highest
sums are drawn, which samples without replacement by weight. Reruns agree.

A batch's texts are joined and searched for words in one pass. Each word's text
is looked up by its place, and runs of words across the end of a text are left
out before features are counted.

Null and empty texts have no features and weight 0. Texts with fewer than
`least_words` words are never drawn. Rows that repeat a document are drawn one
by one. Only gains, one number for each bucket, pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.numbering import with_rank
from rollbook.llm.words import text_pieces
from rollbook.session import materialise

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20

#: Digits, lower-case letters and everything outside ASCII. Texts are joined by a byte that it leaves out.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BETWEEN_TEXTS = b"\0"


def feature_buckets(texts: list[bytes], buckets: int, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every feature, and how many words each text has."""
    joined = BETWEEN_TEXTS.join(texts).lower()
    words, starts = [], []
    for match in WORD.finditer(joined):
        words.append(match[0])
        starts.append(match.start())
    ends = np.cumsum([len(text) + len(BETWEEN_TEXTS) for text in texts])
    text_of = np.searchsorted(ends, np.array(starts, np.int64), "right")
    codes, owners = [np.fromiter(map(crc32, words), np.int64, len(words))], [text_of]
    following = [b" " + word for word in words]
    for length in range(2, longest + 1):
        # The checksum of "a b" goes on from that of "a".
        longer = np.fromiter(map(crc32, following[length - 1 :], codes[-1].tolist()), np.int64, max(len(words) - length + 1, 0))
        codes.append(longer)
        owners.append(np.where(text_of[length - 1 :] == text_of[: len(longer)], text_of[: len(longer)], -1))
    codes, owners = np.concatenate(codes), np.concatenate(owners)
    return codes[owners >= 0] % buckets, owners[owners >= 0], np.bincount(text_of, minlength=len(texts))


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up their own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in text_pieces(batch.column(0)):
                found += np.bincount(feature_buckets(piece, buckets, longest)[0], minlength=buckets)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "features"])

    rows = documents.select("text").mapInArrow(count, "bucket long, features long")
    totals = np.zeros(buckets, np.int64)
    for bucket, features in rows.groupBy("bucket").agg(F.sum("features")).collect():  # at most one row for each bucket
        totals[bucket] = features
    return totals


def fit_weights(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> Callable[..., Column]:
    """A column function from a text to its n_words, n_features and weight, in thousandths of a natural logarithm."""
    own, wanted = (bucket_counts(table, buckets, longest).astype(float) for table in (documents, target))
    ratios = (wanted + 1) * (own.sum() + buckets) / ((own + 1) * (wanted.sum() + buckets))
    gains = np.floor(1000 * np.log(ratios))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [[], [], []]
        for piece in text_pieces(texts):
            found, owners, n_words = feature_buckets(piece, buckets, longest)
            n_features = np.bincount(owners, minlength=len(piece))
            sums = np.bincount(owners, weights=gains[found], minlength=len(piece)).astype(np.int64)
            for column, values in zip(columns, (n_words, n_features, sums // np.maximum(n_features, 1)), strict=True):
                column.append(values.astype(np.int64))
        arrays = [pa.array(np.concatenate(column)) if column else pa.array([], pa.int64()) for column in columns]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_features", "weight"])

    return weigh


def gumbel(seed: int) -> Column:
    """A number drawn by each document's id, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_draw(weighed: DataFrame, percent: int, least_words: int = LEAST_WORDS, seed: int = 7) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank): rank counts the drawn from 1, by falling score, and is null for others.

    `weighed` has a doc_id and what `fit_weights` gives for the text, as
    `weighed`. Of all texts with `least_words` words, `percent` in a hundred are drawn.
    """
    scored = weighed.select("doc_id", "weighed.*").withColumn("score", F.col("weight") + gumbel(seed))
    scored = materialise(weighed.sparkSession, scored, "importance-scores")
    able = F.col("n_words") >= least_words
    ranked = with_rank(scored.where(able), F.struct(-F.col("score"), "doc_id"))
    drawn = percent * scored.where(able).count() // 100
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(rest).drop("n_words")


def resample(documents: DataFrame, target: DataFrame, percent: int, least_words: int = LEAST_WORDS, seed: int = 7) -> DataFrame:
    """The drawn documents, unchanged. Rows with the last drawn one's score and id are all drawn."""
    weigh = fit_weights(documents, target)
    drawn = with_draw(documents.select("doc_id", weigh("text").alias("weighed")), percent, least_words, seed)
    last = drawn.where("rank is not null").agg(F.max(F.struct(-F.col("score"), "doc_id")).alias("last")).select("last.*").first()
    if last[0] is None:
        return documents.limit(0)
    rows = documents.select(F.struct("*").alias("document"), "doc_id", weigh("text").alias("weighed"))
    score = F.col("weighed.weight") + gumbel(seed)
    before = (-score < last[0]) | ((-score == last[0]) & (F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(last[1]))))
    return rows.where((F.col("weighed.n_words") >= least_words) & before).select("document.*")
