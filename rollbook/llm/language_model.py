"""Perplexity under a hierarchical Pitman-Yor language model of words.

Each word is a context, a restaurant whose customers are the words seen after
it and whose tables each serve one word. The tables of all contexts are the
customers of the one parent they share, so a word that is rare in a context
gets its chance from how many contexts know it. The parent's base is spread
over endless words: what it leaves for new ones is the chance of a word that
training never saw.

Seating is drawn by Gibbs sweeps. In each, the customers of a dish leave and
come back one by one, given all other tables. Of several such seatings one is
chosen by its true odds (an independence Metropolis step), as the order in
which customers come back would else matter. After the first sweeps, predictive
probabilities are averaged over the rest. A pair of words seen once has one
table in every seating, so sweeps pass over pairs seen more often only.

Pairs are kept in shares: ranges of the words' hashes, whose number grows with
the texts, so that a share stays small. A share holds all of its words' tables;
those of a context are added up over all shares in each sweep.

Texts are scored in blocks of many. A block asks for each of its words and pairs
once, and the shares answer; only a bounded number of frequent pairs is sent to
all blocks instead. Questions go out in several rounds, by share, so that few of
them take up disk at a time.

A text's tokens are its words, A-Z lower-cased, and one end, so null and empty
texts have one token; a text's first token follows an end. Repeated rows count
and score as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.packing import pack, share_bounds, share_of, unpack
from rollbook.llm.words import Words, mix, text_pieces
from rollbook.session import materialise, remove_made

END = np.uint64(1)

SWEEPS, DISCARDED = 4, 1
STRENGTH = 1.0

#: Pairs of words whose counts are sent to all tasks.
MAX_SENT_PAIRS = 500_000

#: Tokens that a task holds at a time, and bytes of text for each share of the pairs.
BLOCK_TOKENS, SHARE_BYTES = 1_000_000, 8_000_000

#: Rounds in which texts ask for pairs and words.
ROUNDS = 2

PACKED = "share long, columns array<binary>"
ASKED = "share long, kind string, block long, keys binary, found binary"
ANSWERED = "block long, kind string, share long, found binary"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of all texts, and how many each text has. Each token's context is the one before it, or an end."""
    words = Words(texts)
    found = np.full(len(words) + len(texts), END)
    found[np.arange(len(words)) + words.text_of] = words.hashes()
    return found, words.counts + 1


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One hash for each word in its context."""
    return mix(words + mix(contexts))


@dataclass(frozen=True)
class Block:
    """Texts as places in their sorted distinct tokens."""

    known: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> Block:
        found, lengths = (np.concatenate(column) for column in zip(*parts, strict=True))
        return cls(*np.unique(found, return_inverse=True), lengths)

    def pairs(self, **wanted: bool) -> tuple[np.ndarray, ...]:
        """Places of the word and the context of each distinct pair, by word, and what else np.unique is asked for."""
        end = np.searchsorted(self.known, END)
        # Counts are always asked for: without them np.unique fills a hash table, which takes far longer than sorting.
        both, *more = np.unique(self.places << 32 | np.concatenate(([end], self.places[:-1])), **wanted or {"return_counts": True})
        return both >> 32, both & 0xFFFFFFFF, *more[:len(wanted)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, pa.Array]]:
    """Blocks of the texts in the last column, each with the values of the first one."""
    parts, firsts, held = [], [], 0
    for found in batches:
        start = 0
        for texts in text_pieces(found.column(found.num_columns - 1)):
            parts.append(tokens(texts))
            firsts.append(found.column(0).slice(start, len(texts)))
            start += len(texts)
            held += len(parts[-1][0])
            if held >= BLOCK_TOKENS:
                yield Block.of(parts), pa.concat_arrays(firsts)
                parts, firsts, held = [], [], 0
    if parts:
        yield Block.of(parts), pa.concat_arrays(firsts)


def _packed(rows: list[tuple[int, list[bytes]]]) -> pa.Table:
    return pa.table({"share": pa.array([share for share, _ in rows], pa.int64()),
                     "columns": pa.array([columns for _, columns in rows], pa.list_(pa.binary()))})


def _count_pairs(shares: int):
    """How often each word follows each context in a block, by share of the words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches):
            words, contexts, n = block.pairs(return_counts=True)
            words, contexts = block.known[words], block.known[contexts]
            yield from _packed([(share, [pack(column[a:b]) for column in (words, contexts, n)]) for share, a, b in share_bounds(words, shares)]).to_batches()

    return count


class Share:
    """All pairs of some words, in packed columns that are unpacked when asked for.

    words, contexts: hashes; count, customers: how often each one stands here;
    word_once, context_once: its pairs seen once. Pairs have the places of
    their word and context: `once_word` and `once_context` if seen once, else
    `word` and `context`, with their count `n` and their `tables`. Columns after
    these are the tables in the seatings kept.
    """

    NAMES = ["words", "contexts", "count", "customers", "word_once", "context_once", "once_word", "once_context", "word", "context", "n", "tables"]

    def __init__(self, columns: list[bytes]):
        self.columns = columns

    def __getattr__(self, name: str) -> np.ndarray:
        if name not in self.NAMES:
            raise AttributeError(name)
        found = unpack(self.columns[self.NAMES.index(name)], np.uint64 if name in ("words", "contexts") else np.int64)
        setattr(self, name, found)
        return found

    @cached_property
    def kept(self) -> list[np.ndarray]:
        return [unpack(column, np.int64) for column in self.columns[len(self.NAMES):]]

    def word_tables(self, tables: np.ndarray) -> np.ndarray:
        """Tables of each word in this share; a pair seen once has one."""
        return self.word_once + np.bincount(self.word, tables, len(self.word_once))

    def context_tables(self, tables: np.ndarray) -> np.ndarray:
        return self.context_once + np.bincount(self.context, tables, len(self.context_once))

    def seen(self, discount: float) -> np.ndarray:
        """What each pair seen more than once has in its context, less the mean discount."""
        return self.n - discount * sum(self.kept) / max(len(self.kept), 1)

    def keys(self) -> np.ndarray:
        return pair_keys(self.words[self.word], self.contexts[self.context])

    def once_keys(self) -> np.ndarray:
        return pair_keys(self.words[self.once_word], self.contexts[self.once_context])


def _add_pairs(table: pa.Table) -> pa.Table:
    """All pairs of a share, each once."""
    words, contexts, n = (np.concatenate([unpack(row[place]) for row in table["columns"].to_pylist()]) for place in range(3))
    (words, word), (contexts, context) = (np.unique(hashes, return_inverse=True) for hashes in (words, contexts))
    both, places = np.unique(word << 32 | context, return_inverse=True)
    n = np.bincount(places, n).astype(np.int64)
    word, context, once = both >> 32, both & 0xFFFFFFFF, n == 1
    columns = [words, contexts]
    columns += [np.bincount(places, weights, size).astype(np.int64) for weights in (n, once) for places, size in ((word, len(words)), (context, len(contexts)))]
    columns += [word[once], context[once], word[~once], context[~once], n[~once], np.ones(np.count_nonzero(~once), np.int64)]
    return _packed([(table["share"][0].as_py(), [pack(column) for column in columns])])


def _numbers(shares: DataFrame, numbers: Callable[[Share], list], schema: str) -> DataFrame:
    """A row for each number that `numbers` finds in a share."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in schema.split(", ")]
        for columns in (row for batch in batches for row in batch.column(0).to_pylist()):
            yield pa.RecordBatch.from_arrays([column if isinstance(column, pa.Array) else pa.array(column) for column in numbers(Share(columns))], names)

    return shares.select("columns").mapInArrow(rows, schema)


def _lists(columns: np.ndarray) -> pa.Array:
    """Columns of whole numbers as one column of lists."""
    width, rows = columns.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(columns.T.astype(np.int64).ravel()))


def seat(customers: np.ndarray, others: np.ndarray, weight: np.ndarray, discount: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat each dish's customers anew: its tables, and the log of the seating's odds over its chance to be drawn.

    A new table is as likely as `weight` times what the parent has of the dish
    (`others` elsewhere, and the tables here). Customers come one by one; once
    there are many, a thirty-second of them at a time.
    """
    tables, odds = np.ones(len(customers), np.int64), np.zeros(len(customers))
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        coming = np.minimum(max(1, seated // 32), customers[active] - seated)
        new = weight[active] * np.maximum(others[active] + tables[active] - discount, 1e-9)
        total = seated - discount * tables[active] + new
        odds[active] += coming * np.log(total)
        chance = new / total
        tables[active] += draw.random(len(active)) < chance if seated < 64 else draw.binomial(coming, np.clip(chance, 0, 1))
        seated += max(1, seated // 32)
        active = active[customers[active] > seated]
    return tables, odds


def _seat_anew(discount: float, parent: float, sweep: int) -> Callable:
    """Give the pairs of a share new tables, by their counts, their words' tables elsewhere and all tables of their contexts."""
    def anew(shares: pa.Table, answers: pa.Table) -> pa.Table:
        number, share = shares["share"][0].as_py(), Share(shares["columns"][0].as_py())
        held = np.concatenate([unpack(row["found"], np.int64) for row in sorted(answers.to_pylist(), key=lambda row: row["share"])])
        last, often, draw = len(share.NAMES) - 1, len(share.n), np.random.default_rng([sweep, number])
        others = share.word_tables(share.tables)[share.word] - share.tables
        seats = (share.n, others, (STRENGTH + discount * held[share.context]) / parent, discount, draw)
        found, odds = seat(*seats)
        for _ in range(2):
            other, other_odds = seat(*seats)
            better = np.log(draw.random(often)) < other_odds - odds
            found, odds = np.where(better, other, found), np.where(better, other_odds, odds)
        tables = pack(found)
        return _packed([(number, [*share.columns[:last], tables, *share.columns[last + 1:], *[tables] * (sweep >= DISCARDED)])])

    return anew


def _context_parts(numbers: Callable[[Share], list[np.ndarray]], shares: int) -> Callable:
    """Numbers of each context in a share, for the share that adds them up."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, columns in (row.values() for batch in batches for row in batch.to_pylist()):
            share = Share(columns)
            yield from _shared("context", number, share.contexts, np.stack(numbers(share), 1).astype(np.int64), shares)

    return parts


def _add_up(table: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray]:
    """The rows, their distinct keys, the sums of each number, and the place of every key."""
    rows = table.to_pylist()
    parts = [unpack(row["keys"]) for row in rows]
    keys, places = np.unique(np.concatenate(parts), return_inverse=True)
    found = np.concatenate([unpack(row["found"], np.int64).reshape(-1, len(part)) for row, part in zip(rows, parts)], 1)
    return rows, keys, np.stack([np.bincount(places, values, len(keys)) for values in found]).astype(np.int64), places


def _answer_sums(table: pa.Table) -> pa.Table:
    """The sum for each key, sent back to all that have it."""
    rows, _, sums, places = _add_up(table)
    ends = np.cumsum([len(unpack(row["keys"])) for row in rows])
    found = [pack(sums[0][part]) for part in np.split(places, ends[:-1])]
    return pa.table({"block": pa.array([row["block"] for row in rows], pa.int64()), "kind": [row["kind"] for row in rows],
                     "share": [row["share"] for row in rows], "found": found})


def _sums(table: pa.Table) -> pa.Table:
    """The sums for each key, as an offer to all."""
    rows, keys, sums, _ = _add_up(table)
    return pa.table({"share": [rows[0]["share"]], "kind": [rows[0]["kind"]], "block": pa.array([None], pa.int64()),
                     "keys": [pack(keys)], "found": [pack(sums.ravel())]})


@dataclass(frozen=True)
class LanguageModel:
    """What is known of words, contexts and pairs, for each of the seatings kept.

    shares: the pairs, in packed shares; totals: customers and tables of each context, packed too.
    made: folders that hold all this, for `remove_made` once no text is left to score.
    parents: the parent's customers and strength.
    """

    shares: DataFrame
    totals: DataFrame
    made: list[str]
    n_shares: int
    parents: list[float]
    discount: float
    tokens: int
    n_words: int

    @property
    def words(self) -> DataFrame:
        """(word, count, known), known being its tables in all contexts."""
        return _numbers(self.shares, lambda share: [share.words.view(np.int64), share.count, _lists(np.stack([
            share.word_tables(tables) for tables in share.kept]))], "word long, count long, known array<long>")

    @property
    def contexts(self) -> DataFrame:
        """(context, customers, held), held being all its tables."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                keys = unpack(row["keys"], np.int64)
                customers, *held = unpack(row["found"], np.int64).reshape(-1, len(keys))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(customers.astype(np.int64)), _lists(np.stack(held))], ["context", "customers", "held"])

        return self.totals.mapInArrow(rows, "context long, customers long, held array<long>")

    @property
    def pairs(self) -> DataFrame:
        """(word, context, n, seen), seen being n less the mean discount."""
        discount = self.discount
        return _numbers(self.shares, lambda share: [
            share.words[np.append(share.word, share.once_word)].view(np.int64),
            share.contexts[np.append(share.context, share.once_context)].view(np.int64),
            np.append(share.n, np.ones_like(share.once_word)), np.append(share.seen(discount), np.full(len(share.once_word), 1 - discount))],
            "word long, context long, n long, seen double")

    def chance(self) -> Column:
        """The chance of a word in its context, from the columns of all three tables; null where one has no row."""
        customers = STRENGTH + F.coalesce("customers", F.lit(0))

        def asked(place: int, parent: float) -> Column:
            tables = F.when(F.col("known").isNull(), STRENGTH + self.discount * self.n_words).otherwise(F.col("known")[place] - self.discount)
            return (STRENGTH + self.discount * F.coalesce(F.col("held")[place], F.lit(0))) * tables / parent

        from_parent = sum((asked(*seating) for seating in enumerate(self.parents)), F.lit(0.0)) / len(self.parents)
        return (F.coalesce("seen", F.lit(0.0)) + from_parent) / customers


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Learn from all given texts."""
    spark, made = documents.sparkSession, []
    n_shares = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE_BYTES
    counted = documents.select("text").mapInArrow(_count_pairs(n_shares), PACKED)
    shares = materialise(spark, counted.groupBy("share").applyInArrow(_add_pairs, PACKED), "word-pairs", made)

    def added(numbers: Callable[[Share], list], names: str) -> list[int]:
        """Sums over all shares."""
        found = _numbers(shares, lambda share: [[int(number)] for number in numbers(share)], ", ".join(f"{name} long" for name in names.split()))
        return [number or 0 for number in found.agg(*(F.sum(name) for name in names.split())).first()]

    n_words, n_tokens, once, twice = added(lambda share: [
        len(share.words), share.count.sum(), len(share.once_word), (share.n == 2).sum()], "words tokens once twice")
    discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))
    parents = []
    for sweep in range(SWEEPS + 1):
        parent = STRENGTH + once + added(lambda share: [share.tables.sum()], "tables")[0]
        if sweep > DISCARDED:
            parents.append(parent)
        if sweep == SWEEPS:
            break
        parts = shares.mapInArrow(_context_parts(lambda share: [share.context_tables(share.tables)], n_shares), ASKED)
        held = parts.groupBy("share").applyInArrow(_answer_sums, ANSWERED)
        seated = shares.groupBy("share").cogroup(held.groupBy("block")).applyInArrow(_seat_anew(discount, parent, sweep), PACKED)
        old, made = made, []
        shares = materialise(spark, seated, "seating", made)
        remove_made(spark, old)
    parts = shares.mapInArrow(_context_parts(lambda share: [share.customers, *map(share.context_tables, share.kept)], n_shares), ASKED)
    totals = materialise(spark, parts.groupBy("share").applyInArrow(_sums, ASKED), "contexts", made)
    return LanguageModel(shares, totals, made, n_shares, parents, discount, n_tokens, n_words)


def _sent_pairs(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the most frequent pairs, and what each one has seen."""
    def size(share: Share) -> np.ndarray:
        return np.floor(np.log2(share.n) * 4).astype(np.int64)

    found = _numbers(model.shares, lambda share: list(np.unique(size(share), return_counts=True)), "size long, pairs long")
    sizes = dict(found.groupBy("size").agg(F.sum("pairs")).collect())
    least, pairs = max(sizes, default=4) + 1, 0
    while least > 4 and pairs + sizes.get(least - 1, 0) <= MAX_SENT_PAIRS:
        least -= 1
        pairs += sizes.get(least, 0)
    discount = model.discount

    def frequent(share: Share) -> list[np.ndarray]:
        chosen = np.flatnonzero(size(share) >= least)
        return [share.keys()[chosen].view(np.int64), share.seen(discount)[chosen]]

    keys, seen = (column.to_numpy() for column in _numbers(model.shares, frequent, "key long, seen double").toArrow().columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return keys[order], seen[order]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted keys among sorted ones, and whether they are there."""
    places = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return places, keys[places] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _shared(kind: str, block: int | None, keys: np.ndarray, found: np.ndarray | None, shares: int, turn: int | None = None) -> Iterator[pa.RecordBatch]:
    """Keys, and what is known of each, in rows for all shares or those whose turn it is."""
    wanted = slice(None) if turn is None else share_of(keys, shares) % ROUNDS == turn
    keys, found = keys[wanted], None if found is None else found[wanted]
    order = np.argsort(keys)
    keys, found = keys[order], None if found is None else found[order]
    rows = [(share, kind, block, pack(keys[a:b]), None if found is None else pack(found[a:b].T.ravel())) for share, a, b in share_bounds(keys, shares)]
    if rows:
        types = pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(column, of) for column, of in zip(zip(*rows), types)], ["share", "kind", "block", "keys", "found"])


def _offered(shares: int, turn: int) -> Callable:
    """What shares know of their words, and of each pair its count and all its tables in the seatings kept."""
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (row for batch in batches for row in batch.column(0).to_pylist()):
            share = Share(columns)
            yield from _shared("pair", None, share.keys(), np.stack([share.n, sum(share.kept)], 1), shares, turn)
            once = share.once_keys()
            yield from _shared("pair", None, once, np.tile([1, len(share.kept)], (len(once), 1)), shares, turn)
            yield from _shared("word", None, share.words, np.stack([share.count, *map(share.word_tables, share.kept)], 1).astype(np.int64), shares, turn)

    return offer


def _answer(facts: int) -> Callable:
    """What a share knows of the keys each block asks for, or zeros: `facts` numbers for words and contexts, two for pairs."""
    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        width = 2 if rows[0]["kind"] == "pair" else facts
        offers = [(unpack(row["keys"]), unpack(row["found"], np.int64).reshape(width, -1)) for row in rows if row["block"] is None]
        # The last column stands for keys that aren't known.
        keys = np.concatenate([np.zeros(0, np.uint64), *(part for part, _ in offers)])
        found = np.concatenate([*(values for _, values in offers), np.zeros((width, 1), np.int64)], 1)
        order = np.argsort(keys)
        keys, order = keys[order], np.append(order, -1)
        answers = [row for row in rows if row["block"] is not None]
        for row in answers:
            places, there = _find(keys, unpack(row["keys"]))
            row["found"] = pack(found[:, np.where(there, order[places], -1)].ravel())
        return pa.table({name: pa.array([row[name] for row in answers], of) for name, of in (
            ("block", pa.int64()), ("kind", pa.string()), ("share", pa.int64()), ("found", pa.binary()))})

    return answer


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row for each document: doc_id, n_tokens, n_known, base_score and score (log10 of the text's probability)."""
    spark, shares, made = documents.sparkSession, model.n_shares, []
    sent = spark.sparkContext.broadcast(_sent_pairs(model))
    parents, discount, n_words, n_tokens = np.array(model.parents), model.discount, model.n_words, model.tokens
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _blocks(batches):
            columns = [pack(column) for column in (block.known, block.places, block.lengths)]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                                              pa.array([columns], pa.list_(pa.binary()))], ["ids", "columns"])

    coded = documents.select("doc_id", "text").mapInArrow(blocks, f"ids array<{id_type}>, columns array<binary>")
    coded = materialise(spark, coded.select(F.monotonically_increasing_id().alias("block"), "*"), "coded-texts", made)

    def unpacked(columns: list[bytes]) -> Block:
        return Block(unpack(columns[0]), *(unpack(column, np.int64) for column in columns[1:]))

    def asked(turn: int) -> Callable:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, columns in (row.values() for batch in batches for row in batch.to_pylist()):
                block = unpacked(columns)
                words, contexts = block.pairs()
                keys = pair_keys(block.known[words], block.known[contexts])
                keys = np.sort(keys[share_of(keys, shares) % ROUNDS == turn])
                yield from _shared("pair", number, keys[~_find(sent.value[0], keys)[1]], None, shares, turn)
                for kind in ("word", "context"):
                    yield from _shared(kind, number, block.known, None, shares, turn)

        return ask

    answers = None
    for turn in range(ROUNDS):
        rows = coded.select("block", "columns").mapInArrow(asked(turn), ASKED)
        rows = rows.unionByName(model.shares.select("columns").mapInArrow(_offered(shares, turn), ASKED))
        rows = rows.unionByName(model.totals.where(F.col("share") % ROUNDS == turn))
        found = rows.groupBy("share", "kind").applyInArrow(_answer(1 + len(parents)), ANSWERED)
        found = materialise(spark, found, "answers", made)
        answers = found if answers is None else answers.unionByName(found)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = unpacked(texts["columns"][0].as_py())
        found = {"pair": [], "word": [], "context": []}
        for row in sorted(answers.to_pylist(), key=lambda row: row["share"]):
            found[row["kind"]].append(unpack(row["found"], np.int64).reshape(2 if row["kind"] == "pair" else 1 + len(parents), -1))

        words, contexts, places = block.pairs(return_inverse=True)
        keys = pair_keys(block.known[words], block.known[contexts])
        order = np.argsort(keys)
        rows, frequent = _find(sent.value[0], keys[order])
        seen = np.zeros(len(keys))
        seen[order[frequent]] = sent.value[1][rows[frequent]]
        if not frequent.all():
            n, tables = np.concatenate(found["pair"], 1)
            seen[order[~frequent]] = n - discount * tables / len(parents)
        (count, *known), (customers, *held) = (np.concatenate(found[kind], 1) for kind in ("word", "context"))
        from_parent = np.zeros(len(keys))
        for parent, tables, own in zip(parents, known, held):
            tables = np.where(count > 0, tables - discount, STRENGTH + discount * n_words)
            from_parent += (STRENGTH + discount * own)[contexts] * tables[words] / parent / len(parents)
        chance = np.log10((seen + from_parent) / (STRENGTH + customers[contexts]))
        base = np.log10((count + 1) / (n_tokens + n_words + 1))
        text_of = np.repeat(np.arange(len(block.lengths)), block.lengths)
        sums = [np.bincount(text_of, values, len(block.lengths)) for values in ((count > 0)[block.places], base[block.places], chance[places])]
        return pa.table({"doc_id": texts["ids"].combine_chunks().flatten(), "n_tokens": block.lengths, "n_known": sums[0].astype(np.int64),
                         "base_score": sums[1], "score": sums[2]})

    return coded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")


def perplexity(score: Column | str, n_tokens: Column | str) -> Column:
    """10 to the power of the mean negative log10 probability of a token."""
    score, n_tokens = (F.col(part) if isinstance(part, str) else part for part in (score, n_tokens))
    return F.pow(F.lit(10.0), -score / n_tokens)
