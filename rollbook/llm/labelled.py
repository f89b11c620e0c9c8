"""A bounded sample of labelled documents, as hashed n-grams, to fit a text classifier on.

Classifiers are fitted in one task on at most about `max_rows` documents, so
the fit takes the same time at every corpus size; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import byte_ngrams, text_pieces

#: Documents that a classifier is fitted on, in expectation.
MAX_ROWS = 16_000


def hashed_ngrams(size: int, bits: int, lower: bool) -> Callable[..., Column]:
    """A column function: the distinct hashed n-grams of a text."""

    @F.arrow_udf("array<int>")
    def ngrams(texts: pa.Array) -> pa.Array:
        lists = []
        for piece in text_pieces(texts):
            terms, bounds = byte_ngrams(piece, size, bits, lower)
            lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms)))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return ngrams


def sample_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Rows (doc_id, label) with a label of 0 or 1: all of them, or about `max_rows` chosen by a hash of the id."""
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = max_rows / max(known.count(), 1)
    if share >= 1:
        return known
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    ngrams: Callable[..., Column],
    fit: Callable[[list[np.ndarray], np.ndarray], list[bytes]],
    max_rows: int,
) -> list[bytes] | None:
    """Run `fit(terms of each document, 0/1 labels)` in one task and return the arrays it gives, or None without labels."""
    sample = F.broadcast(sample_labels(labels, label, max_rows))
    rows = documents.select("doc_id", "text").join(sample, "doc_id")
    rows = rows.select(F.lit(0).alias("model"), "doc_id", "label", ngrams("text").alias("terms"))

    def fit_group(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["label"].to_numpy(), table["doc_id"].to_numpy()))
        terms = table["terms"].combine_chunks()
        values, offsets = terms.values.to_numpy(), terms.offsets.to_numpy()
        targets = table["label"].to_numpy()[order]
        return pa.table({"arrays": [fit([values[offsets[i] : offsets[i + 1]] for i in order], targets)]})

    fitted = rows.groupBy("model").applyInArrow(fit_group, "arrays array<binary>").first()
    return None if fitted is None else [bytes(array) for array in fitted["arrays"]]


def calibrate(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from margins to probabilities, by Newton's method on smoothed targets."""
    positives = targets.sum()
    goals = np.where(targets == 1, (positives + 1) / (positives + 2), 1 / (len(targets) - positives + 2))
    inputs = np.stack([margins, np.ones_like(margins)])
    curve = np.zeros(2)
    for _ in range(30):
        chances = sigmoid(curve @ inputs)
        slopes = inputs @ (goals - chances) - 1e-3 * curve
        curve = curve + np.linalg.solve((inputs * (chances * (1 - chances) + 1e-6)) @ inputs.T + 1e-3 * np.eye(2), slopes)
    return float(curve[0]), float(curve[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))
