from collections import Counter

from tabscore.llm.repetition import drop_repetitive, evaluate_repetition
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def count_repeated_ngram_words(words: list[bytes], width: int) -> int:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
    )


def reference_repetition_stats(doc_id: int | None, text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    dup_3gram_words = count_repeated_ngram_words(words, 3)
    dup_8gram_words = count_repeated_ngram_words(words, 8)
    longest_repeat = next(
        width
        for width in range(len(words) + 1)
        if not count_repeated_ngram_words(words, width + 1)
    )
    base_failed = len(words) < 50 or 2 * dup_3gram_words > len(words)
    passes_filter = (
        not base_failed
        and 100 * dup_8gram_words <= 30 * len(words)
        and longest_repeat <= 200
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in text_bytes
    )
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        dup_3gram_words,
        dup_8gram_words,
        longest_repeat,
        base_failed,
        passes_filter,
    )


def test_repetition_stats_match_reference(table):
    rows = [
        (seed, random_text(seed, 20 + 7 * seed, 2 + seed).replace("bx ", "b#\n"))
        for seed in range(30)
    ] + edge_case_rows()
    assert_rows(
        evaluate_repetition(table(DOCS_SCHEMA, rows)),
        [reference_repetition_stats(*row) for row in rows],
    )


def test_each_threshold_rejects_independently(table):
    def make_text_with_repeat(repeat_length: int, filler_length: int) -> str:
        return f"{random_text(1, repeat_length)} {random_text(2, filler_length)} {random_text(1, repeat_length)}"

    texts = [
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
        make_text_with_repeat(200, 2000),
        make_text_with_repeat(201, 2000),
    ]
    result_df = evaluate_repetition(
        table(
            DOCS_SCHEMA,
            list(enumerate([*texts, random_text(3, 50), random_text(3, 49)])),
        )
    )
    expected = [
        (0, False, True),
        (1, False, False),
        (2, False, True),
        (3, False, False),
        (4, False, True),
    ]
    assert_rows(
        result_df.select("doc_id", "base_failed", "kept"), [*expected, (5, True, False)]
    )


def test_very_long_text_is_evaluated_without_truncation(table):
    stats = evaluate_repetition(table(DOCS_SCHEMA, [(1, "to be " * 300_000)])).first()
    assert (stats.n_repeat_words, stats.longest_repeat, stats.kept) == (
        600_000,
        599_998,
        False,
    )


def test_filter_preserves_columns_and_handles_empty_input(table):
    rows = [(1, random_text(1, 80)), (2, "again and " * 40), (3, None)]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, rows), "kept", "measures")
    assert drop_repetitive(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    assert evaluate_repetition(docs_df).count() == 3
    assert (
        evaluate_repetition(table(DOCS_SCHEMA, [])).collect()
        == drop_repetitive(table(DOCS_SCHEMA, [])).collect()
        == []
    )
