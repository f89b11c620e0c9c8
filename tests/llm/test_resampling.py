"""Importance resampling, against sums over single features."""

import hashlib
import math
from collections import Counter
from zlib import crc32

from rollbook.llm.queries import benchmark_like_draw
from rollbook.llm.resampling import resample

from tests.llm.conftest import ODD
from tests.llm.plain import runs, words


def features(text):
    found = words(text, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    return [crc32(feature.encode()) % 10_000 for feature in found + runs(found, 2)], len(found)


def test_all_rows_equal_sums_over_features(spark, data_dir):
    source = str(data_dir / "odd")
    documents, target = (spark.read.parquet(f"{source}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = {row["doc_id"]: features(row["text"]) for row in documents}
    own, wanted = (Counter(bucket for text in texts for bucket in text) for texts in
                   ([buckets for buckets, _ in found.values()], [features(row["text"])[0] for row in target]))
    gains = [math.floor(1000 * math.log((wanted[i] + 1) * (own.total() + 10_000) / ((own[i] + 1) * (wanted.total() + 10_000)))) for i in range(10_000)]
    scored = {}
    for doc_id, (buckets, _) in found.items():
        weight = sum(gains[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored[doc_id] = weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))
    able = sorted((-scored[doc_id][1], doc_id) for doc_id, (_, n_words) in found.items() if n_words >= 20)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(able[: 25 * len(able) // 100], 1)}
    expected = {(doc_id, len(found[doc_id][0]), *scored[doc_id], ranks.get(doc_id)) for doc_id in found}
    assert set(map(tuple, benchmark_like_draw(spark, source).collect())) == expected


def test_target_like_documents_are_drawn_whole(make, odd):
    target = make([" ".join(f"topic{i % 7}" for i in range(50))] * 5)
    texts = [" ".join(f"{'topic' if i % 4 == 0 else 'other'}{j % 7}" for j in range(30)) for i in range(80)]
    documents = make([*texts, *ODD])
    drawn = resample(documents, target, percent=20).collect()
    assert len(drawn) == 20 * 81 // 100 and set(drawn) <= set(documents.collect())
    assert sum("topic" in row["text"] for row in drawn) >= 14
    assert resample(odd.limit(0), target, percent=50).count() == 0 and resample(odd, target.limit(0), percent=100).count() == 1


def test_repeated_rows_are_drawn_together(make):
    documents = make(["some words " * 15])
    assert resample(documents.unionByName(documents).unionByName(documents), documents, percent=34).count() == 3
