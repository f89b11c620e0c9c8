"""Operators that return documents keep every column, whatever its name."""

import pytest
from pyspark.sql import functions as F

from rollbook.llm.decontamination import remove_documents, remove_runs
from rollbook.llm.mixing import mix_sources
from rollbook.llm.resampling import resample
from rollbook.llm.simhash import remove_near_duplicates

from tests.llm.conftest import ODD

#: Names that the operators use for columns of their own.
INNER = ["document", "size", "source_size", "target", "copies", "copy", "rate", "seed", "of_source", "weight", "rank", "n_words", "runs",
         "n_hit", "items", "slice_hits", "row", "fingerprint", "component", "weighed", "score", "part", "all_rows"]


@pytest.mark.parametrize("keep", [
    mix_sources,
    remove_near_duplicates,
    lambda documents: remove_documents(documents, documents.select(F.lit("a").alias("item_id"), F.lit("not there").alias("text")).limit(1)),
    lambda documents: remove_runs(documents, documents.select(F.lit("a").alias("item_id"), F.lit("not there").alias("text")).limit(1)),
    lambda documents: resample(documents, documents, percent=100),
])
def test_columns_are_kept(make, keep):
    plain = make([*ODD, "some words of their own " * 9])
    documents = plain.select("doc_id", "text", "source", *[F.concat(F.lit(name), "doc_id").alias(name) for name in INNER])
    found = keep(documents)
    assert found.columns == documents.columns
    assert found.count() > 0 and {tuple(row) for row in found.collect()} <= {tuple(row) for row in documents.collect()}
