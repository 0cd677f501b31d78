import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabscore.llm.substring_dedup import (
    find_duplicate_substrings,
    drop_duplicate_substrings,
)
from tabscore.llm.texts import Texts
from tabscore.llm.window_sort import find_anchor_runs
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_substring_dedup(rows: list, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1):
            duplicate_mask[offset : offset + window] |= (
                counts[text[offset : offset + window]] > 1
            )
        spans = [
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def make_corpus() -> list[tuple]:
    shared_passage = random_text(1, 60)
    base_text = random_text(2, 400)
    texts = [
        f"{random_text(10 + seed, seed)} {shared_passage} é{random_text(50 + seed, 40 - seed)}"
        for seed in range(40)
    ]
    texts += [replace_random_words(base_text, seed, 4) for seed in range(6)]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 900,
        f"{random_text(3, 25)} " * 8,
        f"{random_text(4, 50)} | {random_text(4, 50)}",
    ]
    texts += (
        [random_text(5, 90)[:199]] * 2
        + [random_text(6, 90)[:200]] * 2
        + [random_text(7, 90)[:150], random_text(7, 90)[150:300]] * 2
    )
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("window, bucket_runs", [(200, 1000), (200, 3), (13, 2)])
def test_removed_bytes_match_reference_regardless_of_bucket_size(
    table, many_partitions, window, bucket_runs
):
    assert_rows(
        find_duplicate_substrings(
            table(DOCS_SCHEMA, make_corpus()), window, bucket_runs
        ),
        reference_substring_dedup(make_corpus(), window),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5), st.integers(1, 12))
def test_runs_cover_all_windows_and_equal_windows_share_an_anchor(texts, anchor_bytes):
    anchor_by_window, covered_positions = {}, []
    for text_index, start, end, anchor, is_periodic in zip(
        *find_anchor_runs(Texts.of(pa.array(texts)), 12, anchor_bytes)
    ):
        windows = [
            texts[text_index][offset : offset + 12] for offset in range(start, end)
        ]
        covered_positions += [(text_index, offset) for offset in range(start, end)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert is_periodic or len(set(windows)) == len(windows)
    assert covered_positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


def test_typical_text_has_far_fewer_runs_than_bytes():
    text = random_text(1, 20_000)
    assert (
        len(find_anchor_runs(Texts.of(pa.array([text])), 200, 66).start)
        < len(text) / 50
    )


def test_detects_duplicate_at_end_of_very_long_text(table):
    long_text = random_text(1, 250_000)
    result_df = find_duplicate_substrings(
        table(
            DOCS_SCHEMA, [(1, long_text), (2, long_text[-250:]), (3, "ha " * 100_000)]
        )
    )
    expected = [
        (1, [(len(long_text) - 250, len(long_text))]),
        (2, [(0, 250)]),
        (3, [(0, 300_000)]),
    ]
    assert_rows(result_df.select("doc_id", "removed"), expected)


def test_dedup_preserves_schema_and_returns_valid_utf8(table):
    shared_passage = random_text(1, 50)
    rows = [(1, f"<{shared_passage}é", 0), (2, f">{shared_passage}è", 0), (3, None, 7)]
    docs_df = with_conflicting_columns(
        table(f"{DOCS_SCHEMA}, n_chars long", rows), "removed", "bytes"
    )
    deduplicated_df = drop_duplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [(1, "<�", 2), (2, ">�", 2), (3, None, 7)],
    )


def test_handles_empty_input(table):
    assert find_duplicate_substrings(table(DOCS_SCHEMA, [])).collect() == []
