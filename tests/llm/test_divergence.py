"""Distances between sources, against exact sums over all terms."""

from collections import Counter, defaultdict

from rollbook.llm.divergence import source_divergence
from rollbook.llm.queries import source_audit

from tests.llm.conftest import ODD
from tests.llm.plain import words


def plain_divergence(rows, min_documents, top_terms):
    found_in, counts, expected = defaultdict(Counter), defaultdict(Counter), []
    for row in rows:
        terms = words(row["text"], "[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
        found_in[row["lang"] or ""].update(set(terms))
        counts[row["lang"] or "", row["source"] or ""].update(terms)
    for lang, documents in found_in.items():
        kept = [term for term, number in documents.items() if number >= min_documents]

        def shares(own, kept=kept):
            total = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 5) // (total + 5 * len(kept)) for term in kept}

        own = {source: shares(found) for (of, source), found in counts.items() if of == lang}
        usual = shares(sum((found for (of, _), found in counts.items() if of == lang), Counter()))
        for source, share in own.items():
            pairs = [(-sum(abs(share[term] - other[term]) for term in kept), name) for name, other in own.items() if name != source]
            terms = [(usual[term] - share[term], term) for term in kept if counts[lang, source][term] and share[term] > usual[term]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda pair: (pair[0], pair[1].encode()))[: None if part == "pair" else top_terms]
                expected += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(expected)


def test_all_rows_equal_exact_sums(spark, data_dir):
    source = str(data_dir / "odd")
    rows = spark.read.parquet(f"{source}/documents.parquet").collect()
    assert sorted(map(tuple, source_audit(spark, source).collect())) == plain_divergence(rows, 30, 50)


def test_slices_and_blocks_change_nothing(spark, make, monkeypatch):
    monkeypatch.setattr("rollbook.llm.divergence.BLOCK_CELLS", 4)
    documents = make(["red green blue", "Red red", "GREEN ants", "red ants blue Öl", "Öl 7 red-hot", None, "unseen"] * 2)
    found = source_divergence(documents, min_documents=3, top_terms=2, max_terms=2)
    assert sorted(map(tuple, found.collect())) == plain_divergence(documents.collect(), 3, 2)


def test_sources_without_terms_and_empty_tables(make, odd):
    alone = source_divergence(odd, min_documents=len(ODD) + 1).collect()
    assert {(row["part"], row["value"]) for row in alone} == {("pair", 0)} and len(alone) == 6
    assert source_divergence(odd.limit(0)).count() == 0
