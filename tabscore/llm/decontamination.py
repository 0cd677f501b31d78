"""Detect and remove training documents that contain benchmark text.

The search runs without shuffling the corpus. Each task splits its documents into shards, builds a word-level suffix
array per shard, and binary-searches it for every benchmark suffix. Hits are merged into maximal exact matches.

The benchmark is split into size-bounded blocks that are broadcast in turn, with one pass over the corpus per block.
Only the matches are materialized between passes, never the document text.

Words are runs of ASCII letters, digits and non-ASCII characters. They are ASCII-lowercased and compared exactly.
"""

from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tabscore.llm.documents import (
    KEY,
    doc_id,
    key_columns,
    split_by_size,
    text_or_empty,
)
from tabscore.llm.scratch import Scratch
from tabscore.llm.spans import merge_spans, total_length
from tabscore.llm.suffixes import find_patterns, build_suffix_array
from tabscore.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Parts,
    Texts,
    lengths_to_offsets,
    to_list_array,
    make_text_udf,
    concat_ranges,
    records,
)
from tabscore.operators.lookups import Lookup
from tabscore.storage import materialize

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20
_SHARD_BYTES = 4 << 20
_FINDINGS_SCHEMA = "n_words long, matches array<struct<start: int, end: int, item_id: string, item_start: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A match is a maximal run of at least ``window`` words from an item, or an entire item if it is shorter.
    ``matches`` holds the word offsets of each match, ``n_hit`` counts the words covered by any match, and
    ``item_ids`` lists the matched items as sorted strings.

    Null and empty texts have no words and never match, and an empty benchmark produces no matches. Text is never
    truncated. Duplicate documents and those with a null id each get their own row. Items that share an id count as
    one, and a null ``item_id`` is treated as the empty string. Extra columns may have any name.
    """
    matches = col("matches")
    lengths = transform(matches, lambda match: match["end"] - match["start"])
    return _with_benchmark_matches(
        docs, doc_id(), benchmark, window, block_bytes
    ).select(
        col("carried").alias("doc_id"),
        "n_words",
        total_length(merge_spans(matches)).alias("n_hit"),
        coalesce(array_max(lengths), lit(0)).alias("longest_match"),
        sort_array(array_distinct(matches["item_id"])).alias("item_ids"),
        sort_array(matches).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    with_matches = _with_benchmark_matches(
        docs, struct("*"), benchmark, window, block_bytes
    )
    return with_matches.filter(size("matches") == 0).select("carried.*")


def _with_benchmark_matches(
    docs: DataFrame,
    passthrough: Column,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        text_or_empty(),
    )
    item_bytes = octet_length("text") + octet_length("item_id") + 8
    *earlier_blocks, last_block = split_by_size(
        materialize(items.distinct()), item_bytes, block_bytes
    )
    df = docs.select(passthrough.alias("carried"), "text", *key_columns())
    matches = col("found.matches")
    if earlier_blocks:
        df = _materialize_matches(df, earlier_blocks, window).attach(df, KEY)
        matches = concat(coalesce("matches", array()), matches)
    return df.withColumn("found", _search_block(last_block, window)).select(
        "carried", "found.n_words", matches.alias("matches")
    )


def _materialize_matches(
    docs: DataFrame, blocks: list[DataFrame], window: int
) -> Lookup:
    """Materialize ``matches`` for documents that have any. Passes run sequentially, so a task holds only one block."""

    def find_block_matches(block: DataFrame) -> DataFrame:
        with_matches = docs.select(
            *KEY, _search_block(block, window)["matches"].alias("matches")
        )
        return with_matches.select(
            *KEY, posexplode("matches").alias("place", "match")
        ).distinct()

    with Scratch(docs.sparkSession, "benchmark-matches") as scratch:
        matches = reduce(
            DataFrame.union,
            [scratch.store(find_block_matches(block)) for block in blocks],
        )
        return Lookup.store(
            matches.groupBy(*KEY).agg(collect_list("match").alias("matches"))
        )


def _search_block(block: DataFrame, window: int) -> Column:
    items_bc = block.sparkSession.sparkContext.broadcast(
        tuple(_BenchmarkItems.of(block.toArrow(), window))
    )
    return make_text_udf(
        lambda shard: _search_shard(shard, _BenchmarkItems(*items_bc.value)),
        _FINDINGS_SCHEMA,
        _SHARD_BYTES,
    )(col("text"))


class _BenchmarkItems(NamedTuple):
    """Dictionary-encoded benchmark items, with the start offset and required match length of each suffix."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> Self:
        words = _words(Texts.of(table["text"].combine_chunks()))
        encoded = words.spellings.arrow().dictionary_encode()
        symbols, offsets = words.terminated(encoded.indices.to_numpy() + 1)
        min_lengths = np.clip(words.counts, 1, window)
        n_suffixes = words.counts - min_lengths + 1
        starts = concat_ranges(offsets[:-1], n_suffixes)
        lengths = np.repeat(min_lengths, n_suffixes)
        return cls(
            table["item_id"].combine_chunks(),
            encoded.dictionary,
            symbols,
            offsets,
            starts,
            lengths,
        )

    def within_reach_of(self, symbols: np.ndarray) -> Self:
        """Prune the suffixes that require a word missing from ``symbols``."""
        is_missing = np.ones(len(self.vocabulary) + 1, bool)
        is_missing[symbols] = False
        missing_cumsum = lengths_to_offsets(is_missing[self.symbols])
        can_match = (
            missing_cumsum[self.starts + self.lengths] == missing_cumsum[self.starts]
        )
        return self._replace(
            starts=self.starts[can_match], lengths=self.lengths[can_match]
        )


def _words(texts: Texts) -> Parts:
    return texts.lowered().words(ASCII_NON_ALPHANUMERIC)


def _search_shard(shard: Texts, items: _BenchmarkItems) -> pa.Array:
    words = _words(shard)
    # Words outside the benchmark vocabulary map to 0, which terminates a match just like a document boundary.
    word_ids = (
        pc.index_in(words.spellings.arrow(), items.vocabulary).fill_null(-1).to_numpy()
        + 1
    )
    symbols, offsets = words.terminated(word_ids)
    positions, item_positions, lengths = _longest_matches(
        symbols, items.within_reach_of(word_ids)
    )
    starts = positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
    item_indices = np.searchsorted(items.bounds, item_positions, "right") - 1
    matches = records(
        start=starts.astype(np.int32),
        end=(starts + lengths).astype(np.int32),
        item_id=items.ids.take(item_indices),
        item_start=(item_positions - items.bounds[item_indices]).astype(np.int32),
    )
    return records(
        n_words=words.counts,
        matches=to_list_array(np.searchsorted(positions, offsets), matches),
    )


def _longest_matches(
    symbols: np.ndarray, items: _BenchmarkItems
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard position, benchmark position and length of every maximal match, sorted by shard position.

    A match is a chain of hits that advance by one word on both sides. Only the first and last hit of each chain are
    enumerated, which avoids a cross product of hits when a text and an item both repeat the same phrase.
    """
    suffix_array = build_suffix_array(symbols)
    low, high = find_patterns(
        symbols, suffix_array, items.symbols, items.starts, items.lengths
    )
    has_hit = low < high
    starts, lengths, low, sizes = (
        items.starts[has_hit],
        items.lengths[has_hit],
        low[has_hit],
        (high - low)[has_hit],
    )
    _, unique_idx, item_ngrams = np.unique(
        lengths * len(symbols) + low, return_index=True, return_inverse=True
    )
    positions = suffix_array[concat_ranges(low[unique_idx], sizes[unique_idx])]
    shard_ngrams = np.repeat(np.arange(len(unique_idx)), sizes[unique_idx])

    def find_chain_ends(
        neighbours: np.ndarray, item_neighbours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hit_idx, suffix_idx = _find_mismatched_pairs(
            shard_ngrams, neighbours, item_ngrams, item_neighbours
        )
        chain_order = np.lexsort(
            (positions[hit_idx], positions[hit_idx] - starts[suffix_idx])
        )
        return positions[hit_idx[chain_order]], suffix_idx[chain_order]

    first_hits, suffixes = find_chain_ends(
        symbols[positions - 1], items.symbols[starts - 1]
    )
    last_hits, _ = find_chain_ends(
        symbols[positions + lengths[unique_idx][shard_ngrams]],
        items.symbols[starts + lengths],
    )
    order = np.argsort(first_hits, kind="stable")
    return (
        first_hits[order],
        starts[suffixes][order],
        (last_hits - first_hits + lengths[suffixes])[order],
    )


def _find_mismatched_pairs(
    groups: np.ndarray,
    symbols: np.ndarray,
    other_groups: np.ndarray,
    other_symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs from the two inputs with the same group but different symbols. Symbol 0 always mismatches."""
    keys = groups << 32 | symbols
    order = np.argsort(keys)
    keys, base = keys[order], other_groups << 32
    bounds = (
        base,
        base + other_symbols,
        base + other_symbols + (other_symbols != 0),
        base + (1 << 32),
    )
    group_start, equal_start, equal_end, group_end = (
        np.searchsorted(keys, bound) for bound in bounds
    )
    sizes = np.concatenate([equal_start - group_start, group_end - equal_end])
    return order[
        concat_ranges(np.concatenate([group_start, equal_end]), sizes)
    ], np.repeat(np.tile(np.arange(len(base)), 2), sizes)
