import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tabscore.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode, encode_documents
from tabscore.llm.texts import Texts
from tabscore.llm.tokens import WordCache, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_texts,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.query_plans import get_query_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_ranks(name: str) -> dict[bytes, int]:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(encoder: WordCache, texts: list[str]) -> list[list[int]]:
    return encoder.encode(Texts.of(pa.array(texts, pa.string()))).arrow().to_pylist()


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(table, name):
    codec = BytePairCodec.from_file(resolve_tokenizer_path(name))
    reference = build_reference_encoding(load_ranks(name))
    rows = [*enumerate(edge_case_texts(900)), *edge_case_rows()]
    result = encode_documents(
        with_conflicting_columns(table(DOCS_SCHEMA, rows), "ids"), codec
    )
    result = result.withColumn("decoded", decode(col("ids"), codec))
    assert_rows(
        result,
        [
            (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_query_plan(result)


def test_encoding_matches_tiktoken_for_assigned_code_points(codec):
    encoder = codec.encoder()
    reference = build_reference_encoding(load_ranks("byte_bpe_50k.tiktoken"))

    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(
            st.text(
                st.characters(exclude_categories=["Cs", "Cn"])
                | st.sampled_from(" \n'sa")
            ),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(5))
def test_random_vocabulary_with_ties_rank_gaps_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(14)}
    )
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
    texts = [
        *map(bytes.decode, tokens),
        *("".join(rng.choices("aaabb ", k=30)) for _ in range(300)),
    ]
    reference = build_reference_encoding(ranks)
    assert encode_texts(BytePairCodec.from_ranks(ranks).encoder(), texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_model_scores_pieces_by_rank_and_does_not_normalize(codec):
    model = SentencePieceProcessor(model_proto=codec.model)
    assert [model.get_score(rank) for rank in (0, 300, 50_255)] == [0, -300, -50_255]
    assert model.normalize("Ĳ  ſ") == "Ĳ  ſ"


def test_very_long_texts_and_words(table, codec):
    texts = [random_text(1, 400_000), "ab" * 20_000, " " * 9000 + "x"]
    reference = build_reference_encoding(load_ranks("byte_bpe_50k.tiktoken"))
    result = encode_documents(
        table(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1), codec
    )
    result = (
        result.withColumn("text", decode(col("ids"), codec).cast("string"))
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["text"].to_pylist() == texts
    assert result["ids"].to_pylist() == list(map(reference.encode_ordinary, texts))


def test_full_cache_does_not_change_token_ids():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or [list(word.encode()) for word in words],
        capacity=1,
    )
    for _ in range(2):
        assert encode_texts(cache, ["a b b", "", "a"]) == [list(b"a b b"), [], [97]]
    assert cache_misses == ["a", " b", " b"]


def test_arrays_with_invalid_token_ids_decode_to_null(table):
    codec = BytePairCodec.from_ranks(BYTE_RANKS | {b"ab": 300})
    cases = [([300, 0xC3], b"ab\xc3"), ([], b""), (None, None)]
    cases += [([97, invalid_id], None) for invalid_id in (None, -1, 299, 301, 999)]
    df = table(
        "row int, ids array<long>", [(row, ids) for row, (ids, _) in enumerate(cases)]
    ).coalesce(1)
    assert_rows(
        df.select("row", decode(col("ids"), codec)),
        [(row, text) for row, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 7}, BYTE_RANKS | {b"ab": 1 << 24}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError, match="must"):
        BytePairCodec.from_ranks(ranks)


def test_empty_input(table, codec):
    assert (
        encode_documents(table(DOCS_SCHEMA, []), codec)
        .select(decode(col("ids"), codec))
        .collect()
        == []
    )
