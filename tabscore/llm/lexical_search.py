"""Exact top-k BM25 search in integer arithmetic, over an index of bit-sliced Bloom signatures.

The index stores each document's signature rather than its terms. Weighting the bitmaps of a query's terms gives an
upper bound on every document's score. A search runs in two phases:

1. The documents with the highest upper bounds are scored exactly from their texts. The k-th best of these scores is
   the query's *threshold*: no final result can score lower.
2. Documents whose upper bounds are below the threshold for every query are safely pruned. The rest are scored exactly.

Queries are broadcast in size-limited blocks. There are no per-term posting lists, so a term that occurs in every
document does not become a hot key. Texts are not shuffled unless there are too many candidates to broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tabscore.llm.documents import doc_id, split_by_size, text_or_empty
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.signatures import Postings, Signatures
from tabscore.llm.texts import (
    ASCII_NON_ALPHANUMERIC,
    Parts,
    Texts,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    records,
)
from tabscore.operators.lookups import Lookup
from tabscore.operators.ordering import top_n_per_group
from tabscore.storage import materialize

TOP_K = 20
QUERY_BLOCK_BYTES = 2 << 20

_INDEX_BLOCK_SCHEMA = """keys array<long>, lengths array<long>, bands array<struct<documents: long, slices: binary>>,
    terms array<struct<term: binary, documents: long>>"""
_BLOCK_BYTES = 8 << 20
_RESCORING_BLOCK_BYTES = 4 << 20
_SEEDS_PER_RESULT = 2
_TASKS_PER_MERGE = 256
_ROW_BYTES = 16


class BM25Params(NamedTuple):
    """BM25 parameters: ``saturation`` is k1 in tenths, and ``length_percent`` is b as a percentage."""

    saturation: int = 12
    length_percent: int = 25


@dataclass(frozen=True)
class SignatureIndex:
    """Search index holding the signatures of ``documents`` in ``blocks``, and per-term document ``frequencies``.

    ``size`` is the number of documents with at least one term, and ``total_length`` is their total term count.
    """

    documents: DataFrame
    blocks: DataFrame
    frequencies: DataFrame
    size: int
    total_length: int
    signatures: Signatures

    @classmethod
    def build(
        cls, docs: DataFrame, scratch: Scratch, signatures: Signatures = Signatures()
    ) -> Self:
        """Index every row in a single pass. The index is valid for the lifetime of ``scratch``.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty texts have
        no terms, and texts are never truncated. Duplicate rows and rows with a null id are indexed as ordinary
        documents. Extra columns are ignored regardless of their names.
        """
        if min(signatures) < 1:
            raise ValueError("a key needs at least one bit and one hash")
        documents = docs.select(doc_id(), text_or_empty()).withColumn(
            "key", xxhash64("doc_id", "text")
        )
        build_blocks = partial(_build_index_blocks, signatures=signatures)
        blocks = scratch.store(
            documents.select("key", "text").mapInArrow(
                build_blocks, _INDEX_BLOCK_SCHEMA
            )
        )
        frequencies = (
            blocks.select(inline("terms"))
            .groupBy("term")
            .agg(F.sum("documents").alias("documents"))
        )
        n_docs, total_length = (
            blocks.select(explode("lengths").alias("n"))
            .agg(count("n"), F.sum("n"))
            .first()
        )
        return cls(
            documents,
            blocks.drop("terms"),
            scratch.store(frequencies),
            n_docs,
            total_length or 0,
            signatures,
        )

    def search(
        self,
        items: DataFrame,
        top: int = TOP_K,
        params: BM25Params = BM25Params(),
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the ``top`` documents with a positive score, and their ``rank``, per ``item_id`` and ``text`` row.

        Given N documents with L terms in total, a term with document frequency df has an IDF weight of
        floor(1000 ln((2N + 2) / (2df + 1))). For a document of n terms, let m = 100 - b + b n N div L. A term with
        frequency tf contributes its weight times 10^9 tf div (1000 tf + k1 m) for each occurrence in the query.

        Ties are broken by ascending ``doc_id``, nulls last. A query with no indexed terms, or against an empty index,
        returns no results. Duplicate items and items with a null id are each ranked separately.
        """
        if top < 1 or params.saturation < 0 or not 0 <= params.length_percent <= 100:
            raise ValueError(
                "top must be positive, k1 must not be negative, and b must lie between 0 and 100"
            )
        queries = materialize(
            items.select(
                "item_id", text_or_empty(), monotonically_increasing_id().alias("row")
            )
        )
        row_bytes = octet_length(concat_ws("", "item_id", "text")) + _ROW_BYTES
        results = [
            self._search_block(block, top, params)
            for block in split_by_size(queries, row_bytes, block_bytes)
        ]
        return reduce(DataFrame.unionByName, results)

    def _search_block(
        self, block: DataFrame, top: int, params: BM25Params
    ) -> DataFrame:
        spark, items = block.sparkSession, block.toArrow()
        queries = spark.sparkContext.broadcast(
            tuple(self._queries(items["text"].combine_chunks(), params))
        )

        def scan_index(choose: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
            selector = partial(
                _select_by_upper_bound,
                queries=queries,
                signatures=self.signatures,
                choose=choose,
            )
            return self.blocks.mapInArrow(selector, schema)

        def rerank(candidates: DataFrame) -> DataFrame:
            texts = Lookup.store(candidates.select("key").distinct()).join(
                self.documents, ["key"], "inner"
            )
            rescore = partial(_rescore_candidates, queries=queries, top=top)
            scores = texts.mapInArrow(rescore, "query int, doc_id long, score long")
            return _best(scores, [desc("score"), asc_nulls_last("doc_id")], top)

        n_seeds = _SEEDS_PER_RESULT * top
        seed_candidates = scan_index(
            partial(_leaders, name="key", top=n_seeds),
            "query int, key long, score long",
        )
        kth_results = rerank(
            _best(seed_candidates, [desc("score"), "key"], n_seeds)
        ).filter(col("rank") == top)
        thresholds = np.ones(items.num_rows, np.int64)
        kth_scores = kth_results.select("query", "score").toArrow()
        thresholds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
        results = rerank(
            scan_index(partial(_prune_candidates, floors=thresholds), "key long")
        )
        item_lookup = pa.table(
            {
                "query": np.arange(items.num_rows, dtype=np.int32),
                "item_id": items["item_id"],
            }
        )
        item_results = results.join(
            broadcast(spark.createDataFrame(item_lookup)), "query"
        )
        return stored(
            item_results.select("item_id", "rank", "doc_id", "score"), "search-results"
        )

    def _queries(self, texts: pa.Array, params: BM25Params) -> "_Queries":
        """Look up the IDF weights for a block of queries, dropping terms that have zero weight or are not indexed."""
        words = _extract_terms(Texts.of(texts))
        query_terms = pa.table(
            {"term": pc.unique(words.spellings.arrow()).cast(pa.binary())}
        )
        idf = floor(1000 * log(lit(2.0 * self.size + 2) / (2 * col("documents") + 1)))
        known_terms = self.frequencies.join(
            broadcast(self.blocks.sparkSession.createDataFrame(query_terms)), "term"
        )
        known_terms = (
            known_terms.select("term", idf.alias("weight"))
            .filter("weight > 0")
            .toArrow()
        )
        vocabulary = known_terms["term"].combine_chunks().cast(pa.large_binary())
        terms, query_indices, term_counts = _build_postings(words, vocabulary)
        order = np.argsort(query_indices)
        bounds = lengths_to_offsets(np.bincount(query_indices, minlength=len(texts)))
        weights = known_terms["weight"].to_numpy()[terms] * term_counts
        return _Queries(
            vocabulary,
            bounds,
            terms[order],
            weights[order],
            self.size,
            self.total_length,
            *params,
        )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP_K,
    params: BM25Params = BM25Params(),
) -> DataFrame:
    """Build a temporary index and run ``SignatureIndex.search`` on it."""
    with Scratch(docs.sparkSession, "signatures") as scratch:
        return SignatureIndex.build(docs, scratch).search(items, top, params)


class _Queries(NamedTuple):
    """Queries in CSR layout: ``terms[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices of query ``i``."""

    vocabulary: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    corpus_size: int
    corpus_length: int
    saturation: int
    length_percent: int

    def scores(
        self, postings: Postings, doc_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield document scores per query. Scores are monotonic in term counts, so count bounds give score bounds."""
        relative_lengths = (
            self.length_percent
            * doc_lengths
            * self.corpus_size
            // max(self.corpus_length, 1)
        )
        length_norms = self.saturation * (100 - self.length_percent + relative_lengths)
        order = np.argsort(postings.terms, kind="stable")
        documents = postings.documents[order]
        counts = postings.counts[order]
        tf_scores = 1_000_000_000 * counts // (1000 * counts + length_norms[documents])
        sizes = np.bincount(postings.terms, minlength=len(self.vocabulary))
        offsets = lengths_to_offsets(sizes)
        for start, end in zip(self.bounds, self.bounds[1:]):
            terms = self.terms[start:end]
            scores = np.zeros(len(doc_lengths), np.int64)
            indices = concat_ranges(offsets[terms], sizes[terms])
            np.add.at(
                scores,
                documents[indices],
                np.repeat(self.weights[start:end], sizes[terms]) * tf_scores[indices],
            )
            yield scores


def _extract_terms(texts: Texts) -> Parts:
    return texts.lowered().words(ASCII_NON_ALPHANUMERIC)


def _build_postings(words: Parts, vocabulary: pa.Array) -> Postings:
    term_ids = pc.index_in(words.spellings.arrow(), vocabulary).fill_null(-1).to_numpy()
    return Postings.counted(term_ids[term_ids >= 0], words.owners[term_ids >= 0])


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], signatures: Signatures
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block of texts, with its documents grouped by band and each term's document frequency."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks(_BLOCK_BYTES):
            words = _extract_terms(texts)
            if not words.spellings.size:
                continue
            encoded = words.spellings.arrow().dictionary_encode()
            postings = Postings.counted(encoded.indices.to_numpy(), words.owners)
            fingerprints = Texts.of(encoded.dictionary).fingerprints()
            band_docs, slices = zip(
                *signatures.bands(postings._replace(terms=fingerprints[postings.terms]))
            )
            order = np.concatenate(band_docs)
            block = {
                "keys": batch["key"][rows].take(order),
                "lengths": words.counts[order],
                "bands": records(
                    documents=list(map(len, band_docs)),
                    slices=[band.tobytes() for band in slices],
                ),
                "terms": records(
                    term=encoded.dictionary.cast(pa.binary()),
                    documents=np.bincount(postings.terms),
                ),
            }
            yield pa.record_batch(
                {
                    name: to_list_array([0, len(values)], values)
                    for name, values in block.items()
                }
            )


def _select_by_upper_bound(
    batches: Iterator[pa.RecordBatch],
    queries: Broadcast,
    signatures: Signatures,
    choose: Callable[..., pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``choose`` to each index block's document keys and their per-query score upper bounds."""
    query_block = _Queries(*queries.value)
    fingerprints = Texts.of(query_block.vocabulary).fingerprints()
    for batch in batches:
        for keys, lengths, bands in zip(
            batch["keys"], batch["lengths"], batch["bands"]
        ):
            band_postings, doc_offset = [], 0
            for band in bands.as_py():
                slices = np.frombuffer(band["slices"], np.uint8).reshape(
                    -1, (band["documents"] + 7) // 8
                )
                postings = signatures.highest_counts(slices, fingerprints)
                band_postings.append(
                    postings._replace(documents=postings.documents + doc_offset)
                )
                doc_offset += band["documents"]
            yield choose(
                keys.values,
                query_block.scores(
                    Postings.joined(band_postings), lengths.values.to_numpy()
                ),
            )


def _rescore_candidates(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, top: int
) -> Iterator[pa.RecordBatch]:
    query_block = _Queries(*queries.value)
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks(_RESCORING_BLOCK_BYTES):
            words = _extract_terms(texts)
            scores = query_block.scores(
                _build_postings(words, query_block.vocabulary), words.counts
            )
            yield _leaders(batch["doc_id"][rows], scores, "doc_id", top)


def _leaders(
    labels: pa.Array, scores: Iterator[np.ndarray], name: str, top: int
) -> pa.RecordBatch:
    """Return each query's ``top`` positive scores with document labels. Break ties by ascending label, nulls last."""
    label_order = pc.sort_indices(labels).to_numpy().astype(np.int64)
    results = [np.empty((3, 0), np.int64)]
    for query, query_scores in enumerate(scores):
        kth_score = (
            np.partition(query_scores, -top)[-top] if len(query_scores) > top else 0
        )
        candidates = label_order[query_scores[label_order] >= max(kth_score, 1)]
        top_indices = candidates[
            np.argsort(-query_scores[candidates], kind="stable")[:top]
        ]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query),
                    top_indices,
                    query_scores[top_indices],
                ]
            )
        )
    queries, doc_indices, top_scores = np.concatenate(results, axis=1)
    return pa.record_batch(
        {
            "query": queries.astype(np.int32),
            name: labels.take(doc_indices),
            "score": top_scores,
        }
    )


def _prune_candidates(
    keys: pa.Array, bounds: Iterator[np.ndarray], floors: np.ndarray
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(keys), bool)
    for upper_bounds, threshold in zip(bounds, floors):
        is_candidate |= upper_bounds >= threshold
    return pa.record_batch({"key": keys.filter(is_candidate)})


def _best(df: DataFrame, order_by: list[Column | str], top: int) -> DataFrame:
    """Return the ``top`` rows per query, merging in two stages so that no task receives rows from all the others."""
    bucketed = df.withColumn("heat", floor(spark_partition_id() / _TASKS_PER_MERGE))
    return top_n_per_group(
        top_n_per_group(bucketed, ["query", "heat"], order_by, top).drop("heat"),
        ["query"],
        order_by,
        top,
        "rank",
    )
