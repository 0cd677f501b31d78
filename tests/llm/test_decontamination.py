import re

import pytest

from tabscore.llm.decontamination import drop_contaminated, find_contamination
from tabscore.llm.scratch import Scratch
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(
    doc_id: int | None, text: str | None, items: list, window: int
) -> tuple:
    words, matches = split_words(text), []
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in set(items)
    ):
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                is_equal = [
                    a == b for a, b in zip(words[start:], item_words[item_start:])
                ]
                length = [*is_equal, False].index(False)
                extends_left = (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                )
                if length >= min(window, len(item_words)) and not extends_left:
                    matches.append(
                        (
                            start,
                            start + length,
                            "" if item_id is None else str(item_id),
                            item_start,
                        )
                    )
    matched_positions = {
        pos for start, end, _, _ in matches for pos in range(start, end)
    }
    longest_match = max((end - start for start, end, _, _ in matches), default=0)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        longest_match,
        sorted({match[2] for match in matches}),
        sorted(matches),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_matches_reference_regardless_of_block_size(table, block_bytes):
    rows = [
        (seed, random_text(seed, 5 * seed, 3 + seed % 3).upper()) for seed in range(25)
    ] + edge_case_rows()
    items = [
        (seed, random_text(100 + seed, 2 * seed, 3).replace(" ", ", "))
        for seed in range(13)
    ]
    items += [
        (None, "ÜnÏ? Ünï"),
        (None, "çödé 😀"),
        (20, None),
        (21, "?!"),
        items[5],
        (5, "ONE"),
        (22, "ax " * 9),
    ]
    result = find_contamination(
        table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items), 5, block_bytes
    )
    assert_rows(result, [reference_contamination(*row, items, 5) for row in rows])


def test_only_matches_are_materialized_between_benchmark_blocks(
    table, monkeypatch, no_broadcasts
):
    stored_tables, original_store = [], Scratch.store

    def store_spy(scratch: Scratch, df):
        stored_df = original_store(scratch, df)
        stored_tables.append((stored_df.columns, stored_df.count()))
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    rows = [(seed, random_text(seed, 40)) for seed in range(30)]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, rows * 2), "matches", "match", "place"
    )
    clean_docs = drop_contaminated(docs, table(ITEMS_SCHEMA, rows[:3]), block_bytes=1)
    assert_rows(clean_docs, docs.filter("doc_id >= 3").collect())
    assert stored_tables == [(["doc_id", "text_hash", "place", "match"], 1)] * 2


def test_contamination_threshold_is_ten_words(table):
    item_words = random_text(1, 30).split()
    excerpts = [item_words[5:15], item_words[5:14], item_words[:5], item_words[5:10]]
    docs = table(
        DOCS_SCHEMA,
        [(doc_id, " ".join(excerpt)) for doc_id, excerpt in enumerate(excerpts)],
    ).coalesce(1)
    docs = with_conflicting_columns(docs, "matches", "carried", "found", "n_words")
    assert (
        drop_contaminated(
            docs, table(ITEMS_SCHEMA, [(1, " ".join(item_words))])
        ).collect()
        == docs.filter("doc_id > 0").collect()
    )


def test_searches_very_long_repetitive_text_without_truncation(table):
    docs = table(DOCS_SCHEMA, [(1, "la " * 200_000 + random_text(1, 12))])
    result = find_contamination(
        docs, table(ITEMS_SCHEMA, [(1, "la " * 5000), (2, random_text(1, 12))])
    )
    assert_rows(
        result.select("n_hit", "longest_match", "item_ids"),
        [(200_012, 5000, ["1", "2"])],
    )


def test_empty_input(table):
    assert (
        find_contamination(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
    assert_rows(
        find_contamination(table(DOCS_SCHEMA, [(1, "a b")]), table(ITEMS_SCHEMA, [])),
        [(1, 2, 0, 0, [], [])],
    )
