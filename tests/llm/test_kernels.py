import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from tabscore.llm.components import merge_components
from tabscore.llm.scratch import Scratch
from tabscore.llm.spans import matches, merge_spans, redact_spans
from tabscore.llm.suffixes import build_lcp_array, find_patterns, build_suffix_array
from tabscore.llm.texts import Texts
from tabscore.sources.files import exists
from tests.comparison import assert_rows

SYMBOL_ARRAYS = st.lists(st.integers(0, 3), max_size=60).map(
    lambda values: np.array([*values, 0])
)
no_deadline = settings(deadline=None, database=None)


def suffix(symbols: np.ndarray, start: int) -> list[int]:
    tail = symbols[start:].tolist()
    return tail[: tail.index(0)]


@no_deadline
@given(
    st.lists(st.none() | st.text("aB é\n\t", max_size=30), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_word_and_line_splitting_is_independent_of_block_size(texts, block_bytes):
    words, lines = [], []
    for _, block in Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).blocks(
        block_bytes
    ):
        for results, parts in (
            (words, block.lowered().words()),
            (lines, block.lines()),
        ):
            values = parts.spellings.arrow().to_pylist()
            results += [
                values[start:end] for start, end in zip(parts.bounds, parts.bounds[1:])
            ]
    encoded = [(text or "").encode() for text in texts]
    assert words == [text.lower().split() for text in encoded]
    assert lines == [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]


@no_deadline
@given(st.lists(st.text("ab\x00", max_size=20), min_size=1))
def test_fingerprints_match_only_for_equal_texts(texts):
    fingerprints = Texts.of(pa.array(texts)).fingerprints().tolist()
    assert (
        len(set(zip(texts, fingerprints))) == len(set(texts)) == len(set(fingerprints))
    )


@no_deadline
@given(SYMBOL_ARRAYS)
def test_suffix_and_lcp_arrays_match_reference(symbols):
    suffix_array = build_suffix_array(symbols)
    suffixes = [suffix(symbols, start) for start in suffix_array]
    assert sorted(suffix_array) == list(np.flatnonzero(symbols)) and suffixes == sorted(
        suffixes
    )
    expected_lcp = [
        sum(np.cumprod([a == b for a, b in zip(*pair)]))
        for pair in zip([[], *suffixes], suffixes)
    ]
    assert build_lcp_array(symbols, suffix_array).tolist() == expected_lcp


@no_deadline
@given(SYMBOL_ARRAYS, st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_binary_search_finds_every_occurrence(symbols, pattern):
    suffix_array = build_suffix_array(symbols)
    starts = np.arange(len(pattern))
    for start, low, high in zip(
        starts,
        *find_patterns(
            symbols, suffix_array, np.array(pattern), starts, starts[::-1] + 1
        )
    ):
        prefixes = [
            suffix(symbols, pos)[: len(pattern) - start] for pos in range(len(symbols))
        ]
        assert sorted(suffix_array[low:high]) == [
            pos for pos, prefix in enumerate(prefixes) if prefix == pattern[start:]
        ]


def test_match_offsets_are_in_code_points(table):
    result = table("text string", [("😀a1😀22 333",), ("7",), ("none",), ("",)]).select(
        matches(col("text"), "[0-9]+")
    )
    offsets = [
        [(match.start, match.end) for match in row[0]] for row in result.collect()
    ]
    assert offsets == [[(2, 3), (4, 6), (7, 10)], [(0, 1)], [], []]


def test_overlapping_and_adjacent_spans_are_redacted_once(table):
    spans = [
        {"start": start, "end": end}
        for start, end in [(8, 9), (1, 5), (2, 3), (5, 6), (8, 9)]
    ]
    df = table(
        "text string, spans array<struct<start: int, end: int>>",
        [("😀123456😀89", spans), (None, [])],
    )
    result = df.select(
        size(merge_spans(col("spans"))), redact_spans(col("text"), col("spans"), "#")
    )
    assert_rows(result, [(2, "😀#6😀#9"), (0, None)])


def test_connected_components_handle_long_paths(spark, table):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = table("node long, partner long", [*zip(path, path[1:]), (100, 101)])
    with Scratch(spark, "test") as scratch:
        forest = merge_components(table("node long, root long", []), edges, scratch)
        assert_rows(forest, [*((node, 0) for node in range(1, 60)), (101, 100)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        files = scratch.store(spark.range(3)).inputFiles()
        assert all(exists(spark, path) for path in files)
    assert not any(exists(spark, path) for path in files)
