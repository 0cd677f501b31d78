import random
from itertools import combinations, product

import pytest

from tabscore.llm import jaccard_join
from tabscore.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_copy_groups,
    similar_pairs,
)
from tabscore.llm.scratch import Scratch
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_groups(rows: list, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets, labels = [
        shingles(text, similarity.shingle_words) for _, text in rows
    ], list(range(len(rows)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= similarity.percent * len(
            set_a | set_b
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingle_set), min(members, default=None))
        for row, shingle_set, members in zip(rows, shingle_sets, ids)
    ]


def make_corpus() -> list[tuple]:
    texts = [
        replace_random_words(random_text(1, 120), seed, seed % 6) for seed in range(30)
    ]
    texts += [replace_random_words(random_text(2, 110), seed, 2) for seed in range(30)]
    words = random_text(3, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(300, 0, -12)]
    texts += [
        f"{random_text(4, 80)} {random_text(40 + seed, 2 * seed)}" for seed in range(20)
    ]
    texts += [random_text(70 + seed, 30, 2) for seed in range(20)] + [
        "A b",
        "a  B",
        "a b c",
        "b a",
    ]
    return list(enumerate(texts))


def make_templated_texts(fields: int, words_between: int) -> list[str]:
    """Fill a template with every combination of yes/no fields. All texts have the same number of near-duplicates."""
    field_options = [
        [f"{random_text(field, words_between)} {word}{field}" for word in ("yes", "no")]
        for field in range(fields)
    ]
    return [
        " ".join([*values, random_text(fields, 4)])
        for values in product(*field_options)
    ]


@pytest.fixture
def checked_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    pair_counts = []
    original_verified = jaccard_join._JaccardJoin.verified
    monkeypatch.setattr(
        jaccard_join._JaccardJoin,
        "verified",
        lambda join, pairs: pair_counts.append(pairs.count())
        or original_verified(join, pairs),
    )
    return pair_counts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=3, percent=88, fragments=3)],
)
def test_groups_match_reference(table, many_partitions, similarity):
    rows = make_corpus() + edge_case_rows() + [(None, random_text(1, 120))]
    assert_rows(
        near_copy_groups(table(DOCS_SCHEMA, rows), similarity),
        reference_groups(rows, similarity),
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(table):
    canonical_ids = {}
    members = [
        (doc_id, canonical_ids.setdefault(shingles(text, 5), doc_id))
        for doc_id, text in make_corpus()
    ]
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (x, a), (y, b) in combinations(canonical_ids.items(), 2)
    ]
    result = similar_pairs(table(DOCS_SCHEMA, make_corpus()))
    assert_rows(result.members, members)
    assert_rows(result.links, [pair for pair in pairs if pair[2] >= 0.75])


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(table):
    words_a = random_text(1, 104).split()
    words_b = random_text(2, 104).split()
    long_text = random_text(3, 200_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[: len(long_text) // 2],
    ]
    groups = near_copy_groups(table(DOCS_SCHEMA, list(enumerate(texts))))
    assert_rows(
        groups.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_large_cluster_avoids_all_pairs_verification(table, checked_pairs):
    rows = [
        (seed, replace_random_words(random_text(1, 150), seed, 3 if seed else 0))
        for seed in range(600)
    ]
    assert_rows(
        near_copy_groups(table(DOCS_SCHEMA, rows)).select("component_id").distinct(),
        [(0,)],
    )
    assert sum(checked_pairs) < len(rows)


def test_cluster_without_center_needs_few_comparisons_per_document(
    table, checked_pairs
):
    rows = list(enumerate(make_templated_texts(fields=11, words_between=10)))
    assert_rows(
        near_copy_groups(table(DOCS_SCHEMA, rows)).select("component_id").distinct(),
        [(0,)],
    )
    assert sum(checked_pairs) < 100 * len(rows)


def test_later_passes_find_pairs_across_sub_buckets(table, checked_pairs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_RIVALS", 3)
    monkeypatch.setattr(jaccard_join, "_PAIRS_WORTH_A_PASS", 0)
    rows = list(
        enumerate(
            random.Random(1).sample(
                make_templated_texts(fields=10, words_between=5), 90
            )
        )
    )
    expected = reference_groups(rows, SimilarityConfig())
    assert_rows(near_copy_groups(table(DOCS_SCHEMA, rows)), expected)
    assert len(checked_pairs) > 3 and 1 < len({group for *_, group in expected}) < len(
        rows
    )


def test_shared_boilerplate_produces_no_candidates(table, monkeypatch):
    candidate_counts = []
    original_store = Scratch.store

    def store_spy(scratch: Scratch, df):
        stored_df = original_store(scratch, df)
        candidate_counts.extend(
            [stored_df.count()] if {"largest", "node"} <= set(df.columns) else []
        )
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    pages = table(
        DOCS_SCHEMA,
        [
            (seed, f"{random_text(0, 84)} {random_text(seed, 20)}")
            for seed in range(1, 500)
        ],
    )
    assert near_copy_groups(pages).filter("doc_id != component_id").isEmpty()
    assert candidate_counts == [0]


def test_documents_with_shared_blocks_are_verified_only_if_likely_similar(
    table, checked_pairs
):
    blocks = [random_text(seed, 30) for seed in range(40)]
    rows = [
        (seed, " ".join(random.Random(seed).sample(blocks, 10))) for seed in range(400)
    ]
    rows += [
        (400 + seed, replace_random_words(text, seed, 4)) for seed, text in rows[:20]
    ]
    assert_rows(
        near_copy_groups(table(DOCS_SCHEMA, rows)),
        reference_groups(rows, SimilarityConfig()),
    )
    assert sum(checked_pairs) < 2 * len(rows)


def test_finds_pairs_across_parity_bitmap_size_boundaries(table):
    sizes = [(56, 64), (64, 65), (100, 133), (250, 300), (400, 533), (1000, 1333)]
    rows = [
        (2 * seed + side, random_text(seed, pair[side] + 4))
        for seed, pair in enumerate(sizes)
        for side in (0, 1)
    ]
    expected = [
        (2 * seed, 2 * seed + 1, min_size / max_size)
        for seed, (min_size, max_size) in enumerate(sizes)
    ]
    assert_rows(similar_pairs(table(DOCS_SCHEMA, rows)).links, expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    rows = [
        (3, random_text(1, 90)),
        (2, replace_random_words(random_text(1, 90), 1, 1)),
        *[(4, random_text(2, 9))] * 2,
    ]
    rows += [(5, None), (6, ""), (None, "x")]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows), "owner", "first", "place", "stays", "component_id"
    )
    assert_rows(
        drop_near_duplicates(docs), docs.filter("not doc_id <=> 3").distinct().collect()
    )


def test_empty_input(table):
    assert near_copy_groups(table(DOCS_SCHEMA, [])).collect() == []
