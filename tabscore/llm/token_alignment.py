"""Token alignment between two tokenizers, for distillation across different vocabularies.

Both tokenizers encode the full text with a leading space. An *anchor* is a byte offset where both start a
space-prefixed token. No token crosses an anchor, so anchors split a document into *windows* whose alignment depends
only on their two id sequences. Most windows are common words, so each distinct pair of sequences is aligned once per
block of texts and cached for reuse.

Texts are never shuffled. Corpus-wide statistics are id pair counts, which are pre-aggregated within each task.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabscore.functions.literals import sql_name
from tabscore.llm.documents import doc_id, text_or_empty
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.texts import (
    Texts,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    concat_ranges,
    records,
    segment_sums,
)
from tabscore.llm.tokens import Tokens, WordTable
from tabscore.operators.lookups import Lookup

ALIGNMENT_SCHEMA = """doc_id long, a_ids array<int>, b_ids array<int>, n_groups long, groups string,
    links array<struct<a: int, b: int>>, id_pairs array<struct<a_id: int, b_id: int, links: int>>"""

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"
_BLOCK_BYTES = 1 << 20
_TEXTS_PER_BATCH = 32


class _LoadedTokenizer(NamedTuple):
    """A tokenizer loaded in a task, with the bytes, byte length and leading-space flag of every token id."""

    words: WordTable
    spellings: pa.Array
    lengths: np.ndarray
    is_marked: np.ndarray

    @classmethod
    def of(cls, tokenize: Callable, token_bytes: list[bytes]) -> Self:
        vocab = pa.array(token_bytes, pa.large_binary())
        has_leading_space = np.asarray(pc.starts_with(vocab, " "))
        return cls(
            WordTable(tokenize, vocab),
            vocab,
            Texts.of(vocab).lengths,
            has_leading_space,
        )


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` package."""

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def load(self) -> _LoadedTokenizer:
        # Each task has one core, so the library's thread pool would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def tokenize(texts: list[str]) -> Iterator[list[int]]:
            for batch in batched(texts, _TEXTS_PER_BATCH):
                yield from (
                    encoding.ids
                    for encoding in tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                )

        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
        )
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        token_bytes = [
            (token or "").translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        return _LoadedTokenizer.of(tokenize, token_bytes)


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model that adds its own leading space (dummy prefix) to each text."""

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).read_bytes())

    def load(self) -> _LoadedTokenizer:
        model = SentencePieceProcessor(model_proto=self.model)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(
                model.id_to_piece(list(range(model.get_piece_size())))
            )
        ]
        return _LoadedTokenizer.of(
            lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
            token_bytes,
        )


type AnyTokenizer = ByteLevelTokenizer | PieceTokenizer


def align_tokens(docs: DataFrame, a: AnyTokenizer, b: AnyTokenizer) -> DataFrame:
    """Return each document's token ids from both tokenizers and the alignment between them.

    Shared token boundaries split the tokens into ``n_groups`` groups, whose ids are serialised in ``groups`` as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the zero-based positions of all token pairs with overlapping byte ranges,
    and ``id_pairs`` counts those links per pair of token ids.

    Null and empty texts produce no tokens, as do texts that fail to round-trip through either tokenizer. Special token
    strings are treated as plain text, and texts are never truncated. Duplicate rows and rows with a null id each get
    their own result. Extra columns are ignored regardless of name, and empty input produces empty output.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or (a.load(), b.load())
            for rows, texts in Texts.of(batch["text"]).blocks(_BLOCK_BYTES):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows]} | _align_texts(texts, *tokenizers)
                )

    prefixed_text = when(text_or_empty() != "", concat(lit(" "), text_or_empty()))
    return docs.select(doc_id(), prefixed_text.alias("text")).mapInArrow(
        align_partition, ALIGNMENT_SCHEMA
    )


def count_pairs(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked ``(a_id, b_id)`` pair. Duplicate rows are counted separately."""
    return (
        alignments.select(inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("documents"))
    )


def flag_best_pairs(pair_counts: DataFrame) -> DataFrame:
    """Add ``is_best``, flagging the pairs with the highest document count for each ``a_id``, including ties."""
    # Safe to broadcast: at most one row per vocabulary entry.
    max_counts = broadcast(
        pair_counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    return (
        pair_counts.join(max_counts, "a_id")
        .withColumn("is_best", F.expr("documents = highest"))
        .drop("highest")
    )


def with_pair_support(alignments: DataFrame) -> DataFrame:
    """Replace the ``id_pairs`` column from ``align_tokens`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links to a best match for their ``a_id``, and ``count_sum`` sums the document frequency of
    each link's pair. Both are 0 for rows without links. The input is materialised once, so drop unneeded columns first.
    """
    with Scratch(alignments.sparkSession, "alignments") as scratch:
        payload = struct(
            *[sql_name(name) for name in alignments.columns if name != "id_pairs"]
        )
        indexed = alignments.select(
            payload.alias("carried"),
            "id_pairs",
            monotonically_increasing_id().alias("row"),
        )
        stored_df = scratch.store(indexed)
        pair_lookup = Lookup.measure(
            scratch.store(flag_best_pairs(scratch.store(count_pairs(stored_df))))
        )
        links = pair_lookup.join(
            stored_df.select("row", inline("id_pairs")), ["a_id", "b_id"], "inner"
        )
        sum_exprs = {
            "n_best": F.expr("if(is_best, links, 0)"),
            "count_sum": F.expr("links * documents"),
        }
        support = links.groupBy("row").agg(
            *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
        )
        joined_df = stored_df.select("row", "carried").join(
            support.hint("shuffle_hash"), "row", "left"
        )
        metric_cols = [coalesce(name, lit(0)).alias(name) for name in sum_exprs]
        return stored(joined_df.select("carried.*", *metric_cols), "pair-support")


class _AlignmentCache(NamedTuple):
    """Cached alignments of distinct windows. Window ``i`` has the links from ``bounds[i]`` to ``bounds[i + 1]``.

    For each link, ``a`` and ``b`` hold window-relative token positions and ``pairs`` holds an index into ``id_pairs``.
    """

    groups: pa.Array
    group_counts: np.ndarray
    bounds: np.ndarray
    a: np.ndarray
    b: np.ndarray
    pairs: np.ndarray
    id_pairs: np.ndarray

    @classmethod
    def of(
        cls, a: Tokens, b: Tokens, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> Self:
        a_ends = np.cumsum(a_lengths[a.ids])
        b_ends = np.cumsum(b_lengths[b.ids])
        # Exactly one token pair overlaps between consecutive offsets in the merged list of token ends.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[run_start_mask(ends)]
        a_idx = np.searchsorted(a_ends, ends)
        b_idx = np.searchsorted(b_ends, ends)
        bounds = np.searchsorted(a_idx, a.bounds)
        is_group_end = a_ends[a_idx] == b_ends[b_idx]
        group_counts = segment_sums(is_group_end, bounds)
        link_counts = np.diff(bounds)
        members = [
            pc.binary_join(
                to_list_array(
                    np.append(0, last_idx + 1), pa.array(ids).cast(pa.string())
                ),
                ",",
            )
            for ids, last_idx in (
                (a.ids, a_idx[is_group_end]),
                (b.ids, b_idx[is_group_end]),
            )
        ]
        groups = pc.binary_join(
            to_list_array(
                lengths_to_offsets(group_counts),
                pc.binary_join_element_wise(*members, "|"),
            ),
            ";",
        )
        pairs = pa.array(
            a.ids[a_idx].astype(np.int64) << 32 | b.ids[b_idx]
        ).dictionary_encode()
        positions = a_idx - np.repeat(a.bounds[:-1], link_counts), b_idx - np.repeat(
            b.bounds[:-1], link_counts
        )
        return cls(
            groups,
            group_counts,
            bounds,
            *positions,
            pairs.indices.to_numpy(),
            pairs.dictionary.to_numpy(),
        )


def _align_texts(
    texts: Texts, first: _LoadedTokenizer, second: _LoadedTokenizer
) -> dict[str, pa.Array | np.ndarray]:
    a, b = _tokenize_lossless(texts, first, second)
    a_windows, b_windows = _split_at_anchors(a, b, first, second)
    codes, distinct = _numbered(a_windows, b_windows)
    cache = _AlignmentCache.of(
        a_windows.take(distinct),
        b_windows.take(distinct),
        first.lengths,
        second.lengths,
    )

    window_bounds = np.searchsorted(a_windows.bounds, a.bounds)
    link_counts = np.diff(cache.bounds)[codes]
    links = concat_ranges(cache.bounds[codes], link_counts)
    link_bounds = lengths_to_offsets(link_counts)[window_bounds]

    def rebase(
        window_positions: np.ndarray, windows: Tokens, text_tokens: Tokens
    ) -> np.ndarray:
        starts = windows.bounds[:-1] - np.repeat(
            text_tokens.bounds[:-1], np.diff(window_bounds)
        )
        return window_positions.astype(np.int32)[links] + np.repeat(
            starts.astype(np.int32), link_counts
        )

    return {
        "a_ids": a.arrow(),
        "b_ids": b.arrow(),
        "n_groups": segment_sums(cache.group_counts[codes], window_bounds),
        "groups": pc.binary_join(
            to_list_array(window_bounds, cache.groups.take(codes)), ";"
        ),
        "links": to_list_array(
            link_bounds,
            records(a=rebase(cache.a, a_windows, a), b=rebase(cache.b, b_windows, b)),
        ),
        "id_pairs": _count_pairs_per_text(
            cache.pairs[links], link_bounds, cache.id_pairs
        ),
    }


def _tokenize_lossless(texts: Texts, *tokenizers: _LoadedTokenizer) -> list[Tokens]:
    """Encode the texts with each tokenizer. Texts that fail to round-trip through any of them get no tokens."""
    encoded = [tok.words.encode(texts) for tok in tokenizers]
    matches = [
        pc.equal(enc.spelled(tok.spellings).arrow(), texts.arrow())
        for enc, tok in zip(encoded, tokenizers)
    ]
    return [enc.emptied(np.all(matches, axis=0)) for enc in encoded]


def _split_at_anchors(
    a: Tokens, b: Tokens, first: _LoadedTokenizer, second: _LoadedTokenizer
) -> list[Tokens]:
    """Split both sets of token ids into windows. Every text has a leading space, so it starts at an anchor."""
    candidates = [
        np.flatnonzero(tok.is_marked[enc.ids]) for enc, tok in ((a, first), (b, second))
    ]
    offsets = [
        lengths_to_offsets(tok.lengths[enc.ids])[idx]
        for enc, tok, idx in zip((a, b), (first, second), candidates)
    ]
    _, *shared = np.intersect1d(*offsets, assume_unique=True, return_indices=True)
    return [
        Tokens(enc.ids, np.append(idx[anchors], len(enc.ids)))
        for enc, idx, anchors in zip((a, b), candidates, shared)
    ]


def _numbered(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode windows by their pair of id sequences. Return the codes and each code's first index."""
    separator = pa.scalar(np.int32(-1).tobytes(), pa.large_binary())
    codes = Texts.of(
        pc.binary_join_element_wise(a.packed().arrow(), b.packed().arrow(), separator)
    ).numbered()
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def _count_pairs_per_text(
    pair_codes: np.ndarray, bounds: np.ndarray, id_pairs: np.ndarray
) -> pa.Array:
    """Return the distinct token id pairs in each text with their occurrence counts."""
    keys = np.sort(
        np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds)) | pair_codes
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    pairs = id_pairs[keys[run_starts] & 0xFFFFFFFF]
    counts = np.diff(run_starts, append=len(keys))
    structs = records(
        a_id=(pairs >> 32).astype(np.int32),
        b_id=pairs.astype(np.int32),
        links=counts.astype(np.int32),
    )
    return to_list_array(np.searchsorted(run_starts, bounds), structs)
