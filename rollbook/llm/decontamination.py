"""Benchmark decontamination: find runs of benchmark words in documents.

The benchmark's windows, of 13 words or of a whole shorter item, are hashed
into a set that is sent to all tasks. Each document's windows are probed
against it, hits are verified word by word, and documents or the words hit are
removed. A benchmark too large to send at once is taken in slices of bounded
size, one after another.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
Items without words match nothing; items that repeat an id count as one, and
those without an id are found but not listed. Null and empty texts have no
words and are never contaminated. Columns named like the added ones are
replaced.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import Words, text_pieces
from rollbook.session import materialise

WINDOW = 13

#: Bytes of benchmark text whose windows are sent to the tasks at once.
MAX_SLICE_BYTES = 8 << 20

#: ASCII characters that are neither letters nor digits.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MARKS = 20


class WindowSet:
    """Windows of some benchmark items: hashes for a quick probe, words and item ids to verify hits."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = text.lower().translate(bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))).split()
            length = min(window, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                self.windows[length][tuple(words[start : start + length])].update([] if item is None else [item])
        self.windows = {length: dict(found) for length, found in self.windows.items()}
        self.hashes, self.marks = {}, {}
        for length, found in self.windows.items():
            words = Words([b" ".join(window) for window in found], SEPARATORS)
            hashes = words.window_hashes(length)[words.bounds[:-1]]
            self.hashes[length] = np.unique(hashes)
            self.marks[length] = np.zeros(1 << _MARKS, bool)
            self.marks[length][hashes >> np.uint64(64 - _MARKS)] = True

    def hits(self, words: Words) -> list[tuple[int, int, set[str]]]:
        """First word, word after the last, and items of every window that occurs within one text."""
        found = []
        for length, windows in self.windows.items():
            hashes = words.window_hashes(length)
            starts = np.flatnonzero(self.marks[length][hashes >> np.uint64(64 - _MARKS)])
            starts = starts[np.isin(hashes[starts], self.hashes[length])]
            starts = starts[words.text_of[starts] == words.text_of[starts + length - 1]]
            for start in starts.tolist():
                items = windows.get(tuple(words.word(i) for i in range(start, start + length)))
                if items is not None:
                    found.append((start, start + length, items))
        return sorted(found, key=lambda hit: hit[:2])


def benchmark_hits(windows: WindowSet):
    """A column function: a text's word count, the runs of words hit as [start, stop) pairs, and the items found."""

    @F.arrow_udf("n_words long, runs array<struct<start: long, stop: long>>, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for piece in text_pieces(texts):
            words = Words(piece, SEPARATORS)
            own = [{"n_words": int(count), "runs": [], "items": set()} for count in words.counts]
            text_of = words.text_of
            for start, stop, items in windows.hits(words):
                row, first = own[text_of[start]], words.bounds[text_of[start]]
                start, stop = int(start - first), int(stop - first)
                if row["runs"] and start <= row["runs"][-1]["stop"]:
                    row["runs"][-1]["stop"] = max(stop, row["runs"][-1]["stop"])
                else:
                    row["runs"].append({"start": start, "stop": stop})
                row["items"] |= items
            rows += [row | {"items": sorted(row["items"])} for row in own]
        run = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.string()))]))

    return scan


def _joined_runs(runs: Column) -> Column:
    """Runs that touch or overlap, from several slices, as one."""
    def add(done: Column, run: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], run["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= run["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))

    empty = F.array().cast("array<struct<start: long, stop: long>>")
    return F.aggregate(F.array_sort(runs), empty, add)


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_words, runs (words hit), n_hit (their number) and items (ids of the items found) to documents."""
    spark = documents.sparkSession
    documents = documents.drop("n_words", "runs", "n_hit", "items")
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // MAX_SLICE_BYTES
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).distinct().collect()
        scan = benchmark_hits(WindowSet([(row["item_id"], row["text"].encode()) for row in part], window))
        documents = documents.withColumn("slice_hits", scan("text"))
        runs, found = F.col("slice_hits.runs"), F.col("slice_hits.items")
        if number:
            runs, found = _joined_runs(F.concat("runs", runs)), F.array_union("items", found)
        documents = documents.withColumns({"n_words": F.col("slice_hits.n_words"), "runs": runs, "items": found}).drop("slice_hits")
        if number < slices - 1:
            documents = materialise(spark, documents, "benchmark-hits")
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return documents.withColumn("n_hit", n_hit)


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether benchmark words make up at least this share of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share).cast("decimal(9, 6)"))


def remove_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.05) -> DataFrame:
    """The documents that aren't contaminated, unchanged."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return with_benchmark_hits(rows, benchmark, window).where(~is_contaminated(least_share)).select("document.*")


def remove_runs(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, without the words that were hit and what stands between them."""
    hit = with_benchmark_hits(documents.select(F.struct("*").alias("document"), "text"), benchmark, window)
    texts = F.when(F.col("n_hit") > 0, cut_runs()("text", "runs")).otherwise(F.col("text"))
    return hit.withColumn("text", texts).select(["text" if name == "text" else F.col("document")[name].alias(name) for name in documents.columns])


def cut_runs():
    """A column function: a text without the given runs of words."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rest, start = [], 0
        for piece in text_pieces(texts):
            words = Words(piece, SEPARATORS)
            for text, first, offset, own in zip(piece, words.bounds, words.text_starts, runs[start : start + len(piece)].to_pylist(), strict=False):
                kept, done = [], 0
                for run in own or ():
                    kept.append(text[done : words.starts[first + run["start"]] - offset])
                    done = words.ends[first + run["stop"] - 1] - offset
                rest.append(b"".join([*kept, text[done:]]).decode())
            start += len(piece)
        return pa.array(rest, pa.string())

    return cut
