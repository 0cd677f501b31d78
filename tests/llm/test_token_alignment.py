from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabscore.llm import token_alignment
from tabscore.llm.texts import Texts
from tabscore.llm.token_alignment import (
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokens,
    with_pair_support,
)
from tabscore.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_texts,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import load_ranks

PAIRS_SCHEMA = "doc_id long, id_pairs array<struct<a_id: int, b_id: int, links: int>>"


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor, dict[int, bytes]]:
    byte_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    byte_tokenizer.encode_special_tokens = True
    piece_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    return (
        byte_tokenizer,
        piece_tokenizer,
        {rank: token for token, rank in load_ranks("byte_bpe_50k.tiktoken").items()},
    )


def reference_alignment(text: str | None) -> tuple:
    """Tokenize the full text with both tokenizers and link the two tokens that cover each byte."""
    (byte_tokenizer, piece_tokenizer, bytes_by_id), prefixed_text = (
        plain_tokenizers(),
        f" {text or ''}",
    )
    a_ids = byte_tokenizer.encode(prefixed_text, add_special_tokens=False).ids
    b_ids = piece_tokenizer.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(piece_tokenizer.id_to_piece, b_ids))
    ]
    tokenizations = [[bytes_by_id[token_id] for token_id in a_ids], pieces]
    if any(b"".join(tokens) != prefixed_text.encode() for tokens in tokenizations):
        return [], [], 0, "", [], []
    links = sorted(
        set(
            zip(
                *[
                    [position for position, token in enumerate(tokens) for _ in token]
                    for tokens in tokenizations
                ]
            )
        )
    )
    group_starts = [
        link
        for link, prev_link in zip(links, [(-1, -1), *links])
        if link[0] != prev_link[0] and link[1] != prev_link[1]
    ]
    groups = [
        f"{','.join(map(str, a_ids[i:next_i]))}|{','.join(map(str, b_ids[j:next_j]))}"
        for (i, j), (next_i, next_j) in zip(
            group_starts, [*group_starts[1:], (len(a_ids), len(b_ids))]
        )
    ]
    id_pairs = sorted(
        (*pair, count)
        for pair, count in Counter((a_ids[i], b_ids[j]) for i, j in links).items()
    )
    return a_ids, b_ids, len(groups), ";".join(groups), links, id_pairs


def support(alignments: list[tuple]) -> list[tuple[int, int]]:
    pair_counts = Counter((a, b) for row in alignments for a, b, _ in row[-1])
    max_counts = Counter()
    for (a, _), count in pair_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(n for a, b, n in row[-1] if pair_counts[a, b] == max_counts[a]),
            sum(n * pair_counts[a, b] for a, b, n in row[-1]),
        )
        for row in alignments
    ]


@pytest.fixture(scope="module")
def tokenizers() -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    byte_tokenizer = ByteLevelTokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return byte_tokenizer, PieceTokenizer.from_file(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )


def test_alignments_match_full_text_reference(table, tokenizers):
    rows = [
        *enumerate([*edge_case_texts(900), " ", "a ", "a  ", "a ▁ b", "▁"]),
        *edge_case_rows(),
    ]
    actual = align_tokens(
        with_conflicting_columns(table(DOCS_SCHEMA, rows), "links", "groups"),
        *tokenizers,
    ).collect()
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    assert_rows([(*row[:-1], sorted(row.id_pairs)) for row in actual], expected)
    assert sum(not row.links for row in actual) == 4


def test_aligns_text_longer_than_block_size(table, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "_BLOCK_BYTES", 50_000)
    rows = list(enumerate(["short", random_text(1, 40_000), "ab" * 30_000, None]))
    result_df = align_tokens(
        table(DOCS_SCHEMA, rows).coalesce(1), *tokenizers
    ).selectExpr("doc_id", "groups", "size(links)")
    assert_rows(
        result_df,
        [
            (doc_id, (alignment := reference_alignment(text))[3], len(alignment[4]))
            for doc_id, text in rows
        ],
    )


def test_repeated_window_is_aligned_once(tokenizers, monkeypatch):
    window_counts = []
    original_align = token_alignment._AlignmentCache.of
    monkeypatch.setattr(
        token_alignment._AlignmentCache,
        "of",
        lambda a, *args: window_counts.append(len(a.counts))
        or original_align(a, *args),
    )
    texts = Texts.of(
        pa.array([" unbelievably good, unbelievably good,", " good, unbelievably"] * 50)
    )
    token_alignment._align_texts(texts, *[tokenizer.load() for tokenizer in tokenizers])
    assert window_counts == [2]


def test_pair_support_is_counted_across_all_rows_without_broadcast(
    table, tokenizers, no_broadcasts, many_partitions
):
    rows = [
        *enumerate(edge_case_texts(200) + ["the same hot text"] * 100),
        *edge_case_rows(),
    ]
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    result_df = with_pair_support(
        align_tokens(table(DOCS_SCHEMA, rows), *tokenizers).select("doc_id", "id_pairs")
    )
    assert_rows(
        result_df,
        [(row[0], *stats) for row, stats in zip(alignments, support(alignments))],
    )


def test_tied_pairs_all_count_as_best_and_extra_columns_are_preserved(table):
    rows = [
        (1, [(7, 1, 5), (7, 2, 1), (7, 3, 9)]),
        (2, [(7, 1, 1), (7, 2, 1)]),
        (3, []),
    ]
    result_df = with_pair_support(
        with_conflicting_columns(table(PAIRS_SCHEMA, rows), "row", "carried", "links")
    )
    assert_rows(
        result_df.select("doc_id", "n_best", "count_sum"),
        [(1, 6, 21), (2, 2, 4), (3, 0, 0)],
    )
    assert_rows(
        result_df.select("row", "carried", "`a.b c`").distinct(), [("extra",) * 3]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(table, tokenizers, rows):
    result_df = with_pair_support(align_tokens(table(DOCS_SCHEMA, rows), *tokenizers))
    assert_rows(result_df, [(doc_id, [], [], 0, "", [], 0, 0) for doc_id, _ in rows])
