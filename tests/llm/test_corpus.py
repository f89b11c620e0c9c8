"""Deduplication, mixing, sharding, language model and the whole pipeline."""

import random
from collections import Counter
from timeit import repeat

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.components import connected_components
from rollbook.llm.cuckoo import CuckooFilter, ShardedFilters
from rollbook.llm.language_model import Block, fit_language_model, score_documents, seat
from rollbook.llm.lines import LineIndex
from rollbook.llm.mixing import mix_sources, with_copies
from rollbook.llm.packing import pack, unpack
from rollbook.llm.sharding import with_shards
from rollbook.llm.simhash import near_duplicates, remove_near_duplicates, trie_self_join

from tests.llm.conftest import ODD


def test_cuckoo_filter_finds_all_and_forgets_the_deleted():
    keys = np.random.default_rng(0).integers(0, 1 << 63, (3000, 2)).astype(np.uint64)
    made = CuckooFilter.for_keys(keys[:2000])
    held = lambda part: ShardedFilters({0: made.cells}, 1).holds(part)
    assert held(keys[:2000]).all() and held(keys[2000:]).mean() < 0.02
    made.delete(keys[:1000])
    assert held(keys[1000:2000]).all() and held(keys[:1000]).mean() < 0.02


def test_line_index_is_reversible(make):
    first = make(["Shared line\nown a", " shared LINE \t\nown b", "own c", *ODD])
    second = make(["shared line", "own c\nown c", "x"])
    index = LineIndex.of(first, min_documents=3)
    both = index.add(second)
    lines = lambda index: {row["doc_id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in index.drop_shared_lines(first).collect()}
    assert lines(index)[0] == ("Shared line\nown a", 2, 0)
    assert lines(both)[0] == ("own a", 2, 1) and lines(both)[1] == ("own b", 2, 1) and lines(both)[3] == (None, 1, 0)
    assert lines(both.remove(second)) == lines(index)
    assert lines(both)[2][2] == 0  # twice in one document counts once


def test_line_filters_of_every_size_give_the_same_texts(make, monkeypatch):
    texts = [f"shared {i % 7}\nshared {i % 11}\nown {i}\neverywhere" for i in range(60)] + ODD
    expected = LineIndex.of(make(texts), min_documents=4).drop_shared_lines(make(texts))
    expected = {tuple(row) for row in expected.collect()}
    assert sum(row[-1] for row in expected) == 180
    monkeypatch.setattr("rollbook.llm.lines.MAX_FILTER_BYTES", 0)
    monkeypatch.setattr("rollbook.llm.lines.SHARDS", 1)
    for shard_lines in (500_000, 1):
        monkeypatch.setattr("rollbook.llm.lines.SHARD_LINES", shard_lines)
        few = LineIndex.of(make(texts[:20]), min_documents=4)
        index = few.add(make(texts[20:]))
        assert index._suspects_by_shard(make([]).select("doc_id", F.lit(b"0" * 16).alias("key"))).count() == 0
        assert {tuple(row) for row in index.drop_shared_lines(make(texts)).collect()} == expected
        assert index.remove(make(texts[20:])).counts.count() == few.counts.count()


def test_trie_join_finds_all_close_values():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 40).astype(np.uint64)
    flips = sum((np.uint64(1) << draw.integers(0, 64, (40, 50)).astype(np.uint64)) * (draw.random((40, 50)) < 0.6).astype(np.uint64) for _ in range(3))
    values = np.unique(centres[:, None] ^ flips)
    found = {pair for a, b in trie_self_join(values, np.array([0, len(values)]), 4) for pair in zip(a.tolist(), b.tolist(), strict=True)}
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    assert found == {(i, j) for i, j in np.argwhere(close).tolist() if i < j}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_near_duplicates(make, odd):
    long = " ".join(f"word{i}" for i in range(400))
    documents = make([long, long.upper(), long.replace("word7 ", "other "), "something else entirely, as it happens", *ODD])
    groups = {row["doc_id"]: row["component_id"] for row in near_duplicates(documents).collect()}
    assert [groups[i] for i in range(5)] == [0, 0, 0, 3, 4] and groups[5] == groups[6] == 4 and groups[11] == groups[10]
    assert remove_near_duplicates(odd).columns == odd.columns
    assert near_duplicates(odd.limit(0)).count() == 0


def test_one_row_is_kept_of_each_group_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (4, texts[4])]
    kept = remove_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (4, texts[4])])


def test_mix_meets_its_targets(make, odd):
    draw = random.Random(3)
    documents = make(["w " * draw.randint(1, 40) for _ in range(900)], sources=("a", "b", "b", "b", "b", "b", None))
    rows = with_copies(documents).collect()
    taken, targets = Counter(), {}
    for row in rows:
        taken[row["source"]] += row["size"] * row["copies"]
        targets[row["source"]] = row["target"]
        assert row["copies"] <= 3
    assert abs(sum(targets.values()) - sum(row["size"] for row in rows)) < 1e-6
    assert all(abs(taken[source] - target) < 0.05 * target + 20 for source, target in targets.items())
    assert Counter(row["doc_id"] for row in mix_sources(documents).collect()) == Counter({row["doc_id"]: row["copies"] for row in rows if row["copies"]})
    assert mix_sources(odd).columns and mix_sources(odd.limit(0)).count() == 0


def test_shards_are_even_and_gapless(make, odd):
    draw = random.Random(4)
    documents = make([f"{i % 150} " * draw.randint(20, 60) for i in range(600)] + ["copy"] * 300)
    rows = with_shards(documents, shards=5).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(rows) == 900 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert with_shards(odd, shards=3).count() == len(ODD) and with_shards(odd.limit(0), shards=3).count() == 0


def test_groups_that_fit_a_shard_stay_together(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(f"doc-{i}", f"{i} " * draw.randint(20, 60), "s", "kept", i) for i in range(400)]
    even = sum(len(row[1]) + 1 for row in rows) / 3.2
    rows += [(f"copy-{i}", "copy", "s", "kept", i) for i in range(int(0.8 * even / 5))]
    documents = spark.createDataFrame(rows, "doc_id string, text string, source string, part string, text_key long")
    for limit in (400_000, 50):
        monkeypatch.setattr("rollbook.llm.sharding.TASK_TEXTS", limit)
        found = with_shards(documents, shards=4).collect()
        assert len({row["shard"] for row in found if row["text"] == "copy"}) == 1
        assert sorted((*row[:5],) for row in found) == sorted(rows)
        sizes = Counter()
        for row in found:
            sizes[row["shard"]] += row["size"]
        assert len(sizes) == 4 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_language_model_beats_counts(make, odd):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["ab", "bc", "ca", "dd"], [8, 4, 2, 1], k=20)) for _ in range(60)]
    model = fit_language_model(make(texts))
    likely, rare, new = (row["score"] for row in score_documents(make(["ab", "dd", "never"]), model).orderBy("doc_id").collect())
    assert 0 > likely > rare > new
    rows = score_documents(make([*texts, *ODD]), model).collect()
    assert sum(row["score"] for row in rows[:60]) > sum(row["base_score"] for row in rows[:60])
    assert {row["doc_id"]: row["n_tokens"] for row in rows}[60] == 1 and len(rows) == 60 + len(ODD)
    assert score_documents(odd, fit_language_model(odd.limit(0))).count() == len(ODD)


def test_language_model_learns_which_word_follows_which(make, monkeypatch):
    # All words end in the same letter.
    model = fit_language_model(make(["ra sa", "ta ua"] * 40 + ["va", "wa"]))
    for limit in (500_000, 0):
        monkeypatch.setattr("rollbook.llm.language_model.MAX_SENT_PAIRS", limit)
        seen, crossed = (row["score"] for row in score_documents(make(["ra sa", "ra ua"]), model).orderBy("doc_id").collect())
        assert seen > crossed + 1
    every = model.words.crossJoin(model.contexts).join(model.pairs, ["word", "context"], "left").select("context", model.chance().alias("chance"))
    new = model.contexts.withColumns({"known": F.lit(None).cast("array<long>"), "seen": F.lit(0.0)}).select("context", model.chance().alias("chance"))
    sums = every.unionByName(new).groupBy("context").agg(F.sum("chance").alias("chance")).collect()
    assert len(sums) == 7 and all(abs(row["chance"] - 1) < 1e-9 for row in sums)


def test_distinct_pairs_cost_no_more_than_counted_ones():
    places = np.random.default_rng(0).integers(0, 1000, 1_000_000)
    block = Block(np.arange(1000, dtype=np.uint64), places, np.array([len(places)]))
    assert all((found == counted).all() for found, counted in zip(block.pairs(), block.pairs(return_counts=True)))
    assert min(repeat(block.pairs, number=1, repeat=3)) < 4 * min(repeat(lambda: block.pairs(return_counts=True), number=1, repeat=3))


def test_seating_opens_as_many_tables_as_one_by_one():
    many, draw = np.full(4000, 60), np.random.default_rng(6)
    tables, _ = seat(many, np.full(4000, 5.0), np.full(4000, 0.2), 0.5, draw)
    plain = []
    for _ in range(4000):
        open_tables = 1
        for seated in range(1, 60):
            new = 0.2 * (5 + open_tables - 0.5)
            open_tables += draw.random() < new / (seated - 0.5 * open_tables + new)
        plain.append(open_tables)
    assert abs(tables.mean() - np.mean(plain)) < 0.25


def test_pipeline_keeps_what_the_classifier_counts_as_good(spark, make, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda text, model: F.col(text).cast("double"))
    kept = corpus_pipeline.keep_good(spark, make(["0.4", "0.6", "0.7", "0.9"]), str(data_dir / "sf0.001"))
    assert sorted(row["text"] for row in kept.collect()) == ["0.7", "0.9"]


def test_pipeline_keeps_columns_until_shards(spark, data_dir):
    source = str(data_dir / "sf0.001")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, source)
    assert kept.columns == documents.columns
    result = corpus_pipeline.run(spark, source)
    assert {*documents.columns, "shard", "slot", "size"} == set(result.columns) and result.agg(F.count("*")).first()[0] > 0


def test_packed_numbers_stay_the_same():
    for values in ([], [0, 0], [1, 255, 256, 0], [-1, 5], [1 << 62, 3]):
        assert unpack(pack(np.array(values, np.int64)), np.int64).tolist() == values
    assert len(pack(np.ones(100_000, np.int64))) < 1000
