import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabscore.llm.lexical_search import BM25Params, SignatureIndex, search_documents
from tabscore.llm.scratch import Scratch
from tabscore.llm.signatures import Postings, Signatures
from tabscore.operators.lookups import Lookup
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id string, text string"


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_bm25_search(
    rows: list[tuple], items: list[tuple], top: int = 20, k1: int = 12, b: int = 25
) -> list[tuple]:
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    total_length = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }

    def score(tf: Counter, query_terms: list[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(docs) // total_length
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms
            if term in tf
        )

    results = []
    for item_id, query_terms in ((item_id, terms(text)) for item_id, text in items):
        hits = [
            (doc_id, value)
            for doc_id, tf in docs
            if (value := score(tf, query_terms)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:top], 1)]
    return results


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        random_text(seed, rng.choice([1, 8, 60, 900]), rng.choice([5, 300, 5000]))
        for seed in range(300)
    ]
    return [
        *enumerate(texts + ["Hot TEXT, one of many"] * 150),
        (None, "hot text one of many"),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    queries = [(f"q{seed}", random_text(seed, 12, 400)) for seed in range(500, 520)]
    edge_cases = [
        ("hot", "hot hot text"),
        (None, "ÜNÏ çödé 😀"),
        ("none", None),
        ("blank", " ?"),
        ("unknown", "zzz"),
    ]
    return [*queries, queries[0], *edge_cases]


def test_rankings_match_reference(table, corpus, items):
    docs = with_conflicting_columns(table(DOCS_SCHEMA, corpus), "key", "score", "rank")
    result = search_documents(
        docs,
        with_conflicting_columns(table(ITEMS_SCHEMA, items), "doc_id", "row", "query"),
    )
    assert_rows(result, reference_bm25_search(corpus, items))


def test_rankings_are_exact_with_coarse_signatures_small_blocks_and_shuffles(
    spark, table, corpus, items, no_broadcasts
):
    with Scratch(spark, "index") as scratch:
        index = SignatureIndex.build(
            table(DOCS_SCHEMA, corpus), scratch, Signatures(bits_per_key=1, hashes=40)
        )
        result = index.search(
            table(ITEMS_SCHEMA, items), 3, BM25Params(20, 100), block_bytes=1400
        )
    assert_rows(result, reference_bm25_search(corpus, items, 3, 20, 100))


def test_most_documents_are_pruned_before_rescoring(table, monkeypatch):
    rescored_counts, original_store = [], Lookup.store
    monkeypatch.setattr(
        Lookup,
        "store",
        lambda df: rescored_counts.append(df.count()) or original_store(df),
    )
    rows = [(seed, random_text(seed, 200, 3000)) for seed in range(2000)]
    items = [("q", random_text(-1, 30, 3000))]
    assert_rows(
        search_documents(table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items), 5),
        reference_bm25_search(rows, items, 5),
    )
    assert len(rescored_counts) == 2 and max(rescored_counts) <= 20


@pytest.mark.parametrize(
    "signatures", [Signatures(), Signatures(1, 1), Signatures(1, 50)]
)
def test_signatures_never_underestimate_term_frequency(signatures):
    rng = np.random.default_rng(0)
    counts = rng.zipf(1.5, (5000, 37)).clip(max=1 << 30) * (
        rng.random((5000, 37)) < np.linspace(0, 0.3, 37) ** 2
    )
    fingerprints = rng.integers(1 << 63, size=5000).astype(np.uint64)
    upper_bounds = np.zeros_like(counts)
    term_ids, doc_ids = np.nonzero(counts)
    for members, slices in signatures.bands(
        Postings(fingerprints[term_ids], doc_ids, counts[term_ids, doc_ids])
    ):
        estimates = signatures.highest_counts(slices, fingerprints)
        upper_bounds[estimates.terms, members[estimates.documents]] = estimates.counts
    assert (upper_bounds >= counts).all()
    assert signatures != Signatures() or (upper_bounds[counts == 0] > 0).mean() < 0.01


def test_very_long_documents_and_queries(table):
    rows = [
        (1, random_text(1, 300_000, 20_000)),
        (2, "ax " * 200_000 + "bx"),
        (3, "y" * 500_000),
        (4, "bx"),
    ]
    items = [("long", random_text(2, 50_000, 20_000)), ("word", "y" * 500_000)]
    assert_rows(
        search_documents(table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items)),
        reference_bm25_search(rows, items),
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [("q", "a")]), ([(1, None)], [("q", "a")]), ([(1, "a")], [])],
)
def test_empty_input(table, rows, asked):
    result = search_documents(table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, asked))
    assert result.collect() == [] and result.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
