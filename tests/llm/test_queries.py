"""Packaged document jobs against plain Python, on tables with nulls, repeated texts and odd lines."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash

from rollbook.llm import queries

from tests.llm.plain import ASCII_LOWER, components, runs, words

WORD = r"[^\x20\x09-\x0D]+"
BENCHMARK_WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
BLANK = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def texts(spark, source):
    return {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{source}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_shared_lines(spark, source, texts):
    def key(line):
        return line.strip(BLANK).translate(ASCII_LOWER)

    documents = Counter(shared for text in texts.values() for shared in {key(line) for line in (text or "").split("\n")})
    expected = set()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or documents[key(line)] < 10]
        expected.add((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert {tuple(row) for row in queries.without_shared_lines(spark, source).collect()} == expected


def test_source_mix(spark, source, texts):
    found = rows(queries.source_mix(spark, source))
    of = {row["doc_id"]: row["source"] for row in spark.read.parquet(f"{source}/documents.parquet").collect()}
    sizes, taken = Counter(), Counter()
    for doc_id, text in texts.items():
        assert found[doc_id]["size"] == len(words(text, WORD))
        assert found[doc_id]["taken"] in {copies * found[doc_id]["size"] for copies in range(4)}
        sizes[of[doc_id]] += found[doc_id]["size"]
        taken[of[doc_id]] += found[doc_id]["taken"]
    ordered = sorted(sizes, key=lambda name: (name is None, (name or "").encode("utf-32-be")))
    weight = {name: place % 3 + 1 for place, name in enumerate(ordered)}
    full: set = set()
    while True:
        share = (sizes.total() - sum(3 * sizes[name] for name in full)) / sum(weight[name] for name in ordered if name not in full)
        over = {name for name in ordered if name not in full and weight[name] * share > 3 * sizes[name]}
        if not over:
            break
        full |= over
    for doc_id, row in found.items():
        target = 3 * sizes[of[doc_id]] if of[doc_id] in full else weight[of[doc_id]] * share
        assert row["source_size"] == sizes[of[doc_id]] and abs(row["target"] - target) < 1e-6 * target
        assert abs(taken[of[doc_id]] - target) < 0.1 * target + 500


SECRETS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def test_secrets(spark, source, texts):
    found = rows(queries.secrets(spark, source))
    for doc_id, text in texts.items():
        spans = [(match.start(), place, f"{kind}:{match.start()}:{match.end()}", kind)
                 for place, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for match in re.finditer(pattern, text or "", re.ASCII) if len(match[group]) >= least]
        row = found[doc_id]
        numbers = Counter(kind for *_, kind in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(numbers[kind] for kind in SECRETS)
        listed = [span for _, _, span, _ in sorted(spans)]
        assert row["base_sha256"] == sha256(",".join(listed)) and set(listed) <= set(row["spans"].split(","))


def test_near_duplicates(spark, source, texts):
    marks = {}
    for doc_id, text in texts.items():
        found = words(text, WORD)
        hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in (runs(found, 4) or [" ".join(found)] * bool(found))], np.uint64)
        bits = [(hashes >> np.uint64(bit) & np.uint64(1)).sum() * 2 > len(hashes) for bit in range(64)]
        marks[doc_id] = sum(1 << bit for bit in range(64) if bits[bit])
    ids, values = np.array(list(marks)), np.array(list(marks.values()), np.uint64)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    groups = components(marks, ids[near].tolist())
    found = {tuple(row) for row in queries.near_duplicate_components(spark, source).select("doc_id", "fingerprint", "component_id").collect()}
    assert found == {(doc_id, f"{mark:016x}", groups[doc_id]) for doc_id, mark in marks.items()}


def test_benchmark_overlap(spark, source, texts):
    windows = defaultdict(set)
    for row in spark.read.parquet(f"{source}/benchmark.parquet").collect():
        found = words(row["text"], BENCHMARK_WORD)
        for window in runs(found, min(13, len(found))) if found else []:
            windows[len(window.split(" ")), window].add(str(row["item_id"]))
    lengths = {length for length, _ in windows}
    found_rows = rows(queries.benchmark_overlap(spark, source))
    for doc_id, text in texts.items():
        found, hit, items = words(text, BENCHMARK_WORD), set(), set()
        for length in lengths:
            for start, window in enumerate(runs(found, length)):
                if (length, window) in windows:
                    hit |= set(range(start, start + length))
                    items |= windows[length, window]
        expected = (len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(found))
        assert tuple(found_rows[doc_id])[1:] == expected


def test_quality_counts(spark, source, texts):
    found_rows = rows(queries.quality_rules(spark, source))
    for doc_id, text in texts.items():
        found = re.findall(WORD, text or "")
        eights = runs(found, 8)
        often = Counter(eights)
        repeated = {place for start, run in enumerate(eights) if often[run] > 1 for place in range(start, start + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = found_rows[doc_id]
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (row["base_failed"] and row["kept"])


def test_even_shards(spark, source, texts):
    found_rows = rows(queries.even_shards(spark, source))
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for doc_id, text in texts.items():
        row, raw = found_rows[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(raw) + 1, crc32(raw), "bytes", None)
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shards[text].add(row["shard"])
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(held) == 1 for held in shards.values())


def test_text_probability(spark, source, texts):
    found_rows = rows(queries.text_probability(spark, source))
    known = {doc_id: [*words(text, WORD), ""] for doc_id, text in texts.items()}
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(token for doc_id, tokens in known.items() if not held_out[doc_id] for token in tokens)
    total = counts.total()
    gain = 0.0
    for doc_id, tokens in known.items():
        row = found_rows[doc_id]
        expected = (held_out[doc_id], len(tokens), sum(counts[token] > 0 for token in tokens), total)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == expected
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens)
        assert abs(row["base_score"] - base) < 1e-6 * abs(base)
        gain += (row["score"] - base) * held_out[doc_id]
    assert gain > 0


@pytest.mark.parametrize(("job", "label", "folds", "fold", "limit"), [
    (queries.document_quality, "quality", 4, 2, 0.7), (queries.document_toxicity, "toxic", 5, 0, 0.5)])
def test_scores_of_held_out_documents(spark, data_dir, job, label, folds, fold, limit):
    source = str(data_dir / "sf0.01")
    labels = {row["doc_id"]: row[label] for row in spark.read.parquet(f"{source}/labels.parquet").collect()}
    right, number = 0, 0
    for row in job(spark, source).collect():
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= limit)
        if row["held_out"] and labels.get(row["doc_id"]) is not None:
            number += 1
            right += row["predicted"] == labels[row["doc_id"]]
    assert right > 0.95 * number > 20
