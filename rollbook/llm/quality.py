"""Quality classifier: Naive Bayes support vectors over byte n-grams.

Each distinct n-gram of a text counts once, scaled by the log ratio of its
frequencies in good and in bad documents. A linear model with hinge loss is
fitted to these vectors, brought to unit length, by dual coordinate descent,
and a logistic curve fitted on documents kept apart turns margins into
probabilities.

Null and empty texts get the score of a text without any known n-gram.
Repeated rows are scored alike. Without labels of both classes every score is
the share of good labels, or 0.5 where there are none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.labelled import MAX_ROWS, calibrate, fit_on_sample, hashed_ngrams, sigmoid
from rollbook.llm.words import byte_ngrams, text_pieces

SIZE, BITS = 3, 18

#: The score from which a document counts as good.
LEAST_GOOD_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """ratios: log-count ratio of each hashed n-gram; weights: its weight in the linear model."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, penalty: float = 1.0, passes: int = 12
) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model over sparse unit-length rows (indices, values)."""
    weights, bias = np.zeros(1 << BITS), 0.0
    duals, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            indices, values = rows[i]
            slope = signs[i] * (weights[indices] @ values + bias) - 1
            dual = min(max(duals[i] - slope / 2, 0.0), penalty)  # the bias adds 1 to the squared length of 1
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[indices] += step * values
                bias += step
                duals[i] = dual
                largest = max(largest, abs(step))
        if largest < 0.01:
            break
    return weights, bias


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(float(np.linalg.norm(values)), 1e-9)


def fit_arrays(terms: list[np.ndarray], targets: np.ndarray) -> list[bytes]:
    """Fit on four fifths of the documents, calibrate on the rest, and pack the model into arrays."""
    apart = np.arange(len(terms)) % 5 == 4
    if len(set(targets[apart])) < 2 or len(set(targets[~apart])) < 2:
        apart = np.ones(len(terms), bool)
        learn = np.arange(len(terms))
    else:
        learn = np.flatnonzero(~apart)
    if len(set(targets)) < 2:
        share = np.clip(targets.mean(), 0.001, 0.999)
        constant = [0.0, 0.0, np.log(share / (1 - share))]
        return [np.zeros(2 << BITS, np.float32).tobytes(), np.array(constant).tobytes()]
    good, bad = np.ones(1 << BITS), np.ones(1 << BITS)
    for i in learn:
        (good if targets[i] else bad)[terms[i]] += 1
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    rows = [(terms[i], _unit(ratios[terms[i]])) for i in learn]
    weights, bias = dual_coordinate_descent(rows, np.where(targets[learn] == 1, 1, -1))
    held = np.flatnonzero(apart)
    margins = np.array([weights[terms[i]] @ _unit(ratios[terms[i]]) + bias for i in held])
    curve = calibrate(margins, targets[held])
    return [np.concatenate([ratios, weights]).astype(np.float32).tobytes(), np.array([bias, *curve]).tobytes()]


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_ROWS) -> QualityModel:
    """Learn from about `max_rows` of the documents that `labels` (doc_id, label 0 or 1) covers."""
    arrays = fit_on_sample(documents, labels, label, hashed_ngrams(SIZE, BITS, lower=False), fit_arrays, max_rows)
    if arrays is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), 0.0, 0.0, 0.0)
    ratios, weights = np.frombuffer(arrays[0], np.float32).reshape(2, -1)
    return QualityModel(ratios, weights, *np.frombuffer(arrays[1]).tolist())


def score_texts(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    """The probability of each text to be good."""
    terms, bounds = byte_ngrams(texts, SIZE, BITS)
    ratios = model.ratios[terms].astype(np.float64)
    lengths = np.sqrt(np.add.reduceat(ratios * ratios, bounds[:-1]))
    margins = np.add.reduceat(ratios * model.weights[terms], bounds[:-1]) / np.maximum(lengths, 1e-9) + model.bias
    return sigmoid(model.slope * margins + model.intercept)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(model, piece) for piece in text_pieces(texts))]))

    return score(text)
