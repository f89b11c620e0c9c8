"""Toxicity classifier: a factorization machine over hashed terms.

A term is a lower-cased word or its first four to eight bytes, so inflected and
compounded insults share terms. All terms are kept whose presence depends on the
label beyond chance (by chi-squared); each gets a weight and a short vector, and
the dot products of the vectors of all pairs of a text's terms add what a term
means beside another, such as an insult beside the mention of a group.

Null and empty texts get the score of a text without any kept term. Repeated
rows are scored alike. Without labels of both classes every score is about the
share of toxic labels, or 0.5 where there are none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from rollbook.llm.labelled import MAX_ROWS, fit_on_sample, sigmoid
from rollbook.llm.words import text_pieces, words_and_beginnings

BEGINNINGS, BITS = range(4, 9), 18
FACTORS, PASSES = 4, 6

#: Chi-squared that one in a thousand terms reaches by chance.
LEAST_DEPENDENCE = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """slots: row of each hashed term in `table`, or -1; table: weight and factors of each kept term."""

    slots: np.ndarray
    table: np.ndarray
    bias: float


@F.arrow_udf(ArrayType(IntegerType()))
def hashed_terms(texts: pa.Array) -> pa.Array:
    """The distinct hashed terms of each text."""
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms)) for terms, bounds in (
        words_and_beginnings(piece, BEGINNINGS, BITS) for piece in text_pieces(texts))]
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))


def telling_terms(terms: list[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """The terms found in at least three documents whose presence depends on the label."""
    counts = np.zeros((2, 1 << BITS))
    for found, target in zip(terms, targets, strict=True):
        counts[target, found] += 1
    total = counts.sum(axis=0)
    expected = np.outer([1 - targets.mean(), targets.mean()], total)
    dependence = ((counts - expected) ** 2 / np.maximum(expected, 1e-9)).sum(axis=0)
    return np.flatnonzero((total >= 3) & (dependence >= LEAST_DEPENDENCE))


def _scores(table: np.ndarray, bias: float, rows: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Logit of one document, with the scale of its terms, their factors and the factors' sum."""
    scale = 1 / np.sqrt(len(rows) + 1)
    factors = table[rows, 1:]
    total = factors.sum(axis=0)
    pairs = (total @ total - (factors * factors).sum()) / 2
    return bias + scale * table[rows, 0].sum() + scale * scale * pairs, scale, factors, total


def fit_arrays(terms: list[np.ndarray], targets: np.ndarray) -> list[bytes]:
    """Fit the machine with adaptive gradient steps on the logistic loss, and pack it into arrays."""
    kept = telling_terms(terms, targets)
    slots = np.full(1 << BITS, -1, np.int32)
    slots[kept] = np.arange(len(kept))
    rows = [found[found >= 0] for found in (slots[found] for found in terms)]
    draw = np.random.default_rng(0)
    table = np.concatenate([np.zeros((len(kept), 1)), draw.normal(0, 0.01, (len(kept), FACTORS))], axis=1)
    squares = np.full_like(table, 0.01)
    share = np.clip(targets.mean(), 0.001, 0.999)
    bias = float(np.log(share / (1 - share)))
    for _ in range(PASSES if 0 < targets.sum() < len(targets) else 0):
        for i in draw.permutation(len(rows)):
            logit, scale, factors, total = _scores(table, bias, rows[i])
            error = sigmoid(logit) - targets[i]
            steps = np.empty((len(rows[i]), 1 + FACTORS))
            steps[:, 0] = error * scale
            steps[:, 1:] = error * scale * scale * (total - factors)
            steps += 1e-5 * table[rows[i]]
            squares[rows[i]] += steps * steps
            table[rows[i]] -= 0.1 * steps / np.sqrt(squares[rows[i]])
            bias -= 0.01 * error
    return [slots.tobytes(), table.astype(np.float32).tobytes(), np.array([bias]).tobytes()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from about `max_rows` of the documents that `labels` (doc_id, label 0 or 1) covers."""
    arrays = fit_on_sample(documents, labels, label, hashed_terms, fit_arrays, max_rows)
    if arrays is None:
        return ToxicityModel(np.full(1 << BITS, -1, np.int32), np.zeros((0, 1 + FACTORS), np.float32), 0.0)
    table = np.frombuffer(arrays[1], np.float32).reshape(-1, 1 + FACTORS)
    return ToxicityModel(np.frombuffer(arrays[0], np.int32), table, float(np.frombuffer(arrays[2])[0]))


def score_texts(model: ToxicityModel, texts: list[bytes]) -> np.ndarray:
    """The probability of each text to be toxic."""
    terms, bounds = words_and_beginnings(texts, BEGINNINGS, BITS)
    slots = model.slots[terms]
    known = slots >= 0
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
    values = model.table[slots[known]].astype(np.float64)
    sums = np.stack([np.bincount(text_of, column, len(texts)) for column in values.T])
    squares = np.bincount(text_of, (values[:, 1:] ** 2).sum(axis=1), len(texts))
    scale = 1 / np.sqrt(np.bincount(text_of, minlength=len(texts)) + 1)
    return sigmoid(model.bias + scale * sums[0] + scale**2 * ((sums[1:] ** 2).sum(axis=0) - squares) / 2)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(model, piece) for piece in text_pieces(texts))]))

    return score(text)
