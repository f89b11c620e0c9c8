"""Near-duplicates by word shingles, against all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm.minhash import chance_collision, registers, similar_documents
from rollbook.llm.queries import similar_shingle_sets

from tests.llm.conftest import ODD
from tests.llm.plain import components, runs, words


def plain_groups(rows, size):
    sets = {}
    for row in rows:
        found = words(row["text"], r"[^\x20\x09-\x0D]+")
        sets[row["doc_id"]] = set(runs(found, size)) or {" ".join(found)} - {""}
    links = [(a, b) for a, b in combinations(sets, 2) if len(sets[a]) and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    groups = components(sets, links)
    return {(doc_id, len(found), groups[doc_id]) for doc_id, found in sets.items()}


def mutated(draw, text, changes):
    found = text.split()
    for place in draw.sample(range(len(found)), changes):
        found[place] = f"new{draw.random()}"
    return " ".join(found)


def test_all_rows_equal_all_pairs(spark, data_dir):
    source = str(data_dir / "odd")
    rows = spark.read.parquet(f"{source}/documents.parquet").collect()
    found = {tuple(row) for row in similar_shingle_sets(spark, source).collect()}
    assert found == {(*row, row[0] == row[2]) for row in plain_groups(rows, 2)}


@pytest.mark.parametrize("block", [2_000_000, 2_000])
def test_groups_of_near_copies_and_short_texts(make, monkeypatch, block):
    monkeypatch.setattr("rollbook.llm.minhash.BLOCK_SHINGLES", block)
    draw = random.Random(8)
    bases = [" ".join(f"{name}{i}" for i in range(length)) for name, length in (("a", 60), ("b", 60), ("c", 9), ("d", 300))]
    texts = [mutated(draw, base, draw.randint(0, len(base.split()) // 12)) for base in bases for _ in range(60)]
    documents = make([*texts, *ODD, "one two three four five", "one two three four five six"])
    assert {tuple(row) for row in similar_documents(documents, size=2).collect()} == plain_groups(documents.collect(), 2)


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(9)
    shared = draw.integers(0, 1 << 63, 4000).astype(np.uint64) * np.uint64(2)
    first, second = (registers(np.sort(part)).view(np.uint16) for part in (shared[:3000], shared[1000:]))
    assert abs((first == second).mean() - 0.5) < 0.15
    sets = [registers(np.sort(draw.integers(0, 1 << 63, 500).astype(np.uint64) * np.uint64(2))).view(np.uint16) for _ in range(300)]
    equal = np.mean([(a == b).mean() for a, b in combinations(sets, 2)])
    assert abs(equal / chance_collision(np.array([500]), np.array([500]))[0] - 1) < 0.25


def test_empty_tables(odd):
    assert similar_documents(odd.limit(0)).count() == 0
