"""Exact Jaccard self-join on word n-grams using vertical partitioning, and the resulting near-duplicate groups.

The global n-gram ordering is split into fragments, and each set into one segment per fragment. The overlap of two
sets is computed per fragment and summed per pair (Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics", 2017). Four filters prune most pairs without introducing false negatives:

1. Exclusive n-gram filter: a document with too many n-grams that occur nowhere else cannot match any other.
2. Exact deduplication: documents with identical sets are collapsed into one node.
3. Prefix filter: matching nodes share one of their rarest n-grams and have enough remaining to reach the threshold.
4. Parity filter: two sets differ in every n-gram bucket where their counts have different parity. This bounds their
   overlap using about one bit per n-gram, so segments are joined only for pairs that may reach the threshold.

N-grams are compared by 64-bit fingerprints, and whole sets by 256-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    floor,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tabscore.llm.components import merge_components, compress_paths, with_root
from tabscore.llm.documents import (
    KEY,
    null_safe_left_join,
    doc_id,
    key_columns,
    text_or_empty,
    with_findings,
)
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.shingles import ShingleSets, assign_fragments
from tabscore.llm.texts import (
    Texts,
    alone,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    mix64,
)
from tabscore.operators.ordering import top_n_per_group

# When counting exclusive n-grams, each task holds the n-gram equivalent of this many bytes of text.
_TEXT_BYTES_PER_TASK = 8 << 20
_COUNTING_BLOCK_BYTES = 4 << 20
# Approximate candidates per node for a hot n-gram in the first pass, and the growth factor for each later pass.
_RIVALS = 32
# Up to this many pairs across all hot n-grams, enumerating them is faster than running another pruning pass.
_PAIRS_WORTH_A_PASS = 10_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: two sets of ``shingle_words``-grams match if they share at least ``percent`` of their union."""

    shingle_words: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.fragments) < 1:
            raise ValueError(
                "percent is from 1 to 100, and shingle_words and fragments are positive"
            )

    def reached(self, overlap: Column) -> Column:
        """Return whether ``overlap`` meets the Jaccard threshold for sets of ``size`` and ``partner_size``."""
        return (100 + self.percent) * overlap >= self.percent * (
            col("size") + col("partner_size")
        )


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its set's ``representative_id``; ``links`` pairs similar representatives."""

    members: DataFrame
    links: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all matching pairs of distinct sets, as ``doc_id``, the larger ``partner_id`` and their ``jaccard``.

    Each set is represented by its smallest id. Edge cases are handled as in ``near_copy_groups``, which is much
    cheaper if only the groups are needed: the number of pairs is quadratic in the size of a near-duplicate group.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        join = _JaccardJoin(docs, similarity, scratch)
        edges = join.verified(
            join.pairs_across(
                join.contested(join.prefixes.withColumn("root", col("node")))
            )
        )
        for side in ("node", "partner"):
            edges = edges.join(
                join.nodes.select("node", "first.doc_id").toDF(side, f"{side}_id"), side
            )
        ids = array_sort(array("node_id", "partner_id"))
        edges = edges.select(
            ids[0].alias("doc_id"), ids[1].alias("partner_id"), "jaccard"
        )
        members = join.labelled(join.nodes).select(
            "doc_id", col("first.doc_id").alias("representative_id")
        )
        return SimilarPairs(
            stored(members, "equal-sets"), stored(edges, "similar-pairs")
        )


def near_copy_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text shorter than the shingle width yields one shingle. A null text, or one without words, has an empty set and
    matches nothing. Texts are never truncated. Every row counts as a document, so duplicate rows match each other;
    null ids sort last. Extra columns may have any name. Empty input produces empty output.
    """
    return _find_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group found by ``near_copy_groups``.

    Rows with identical id and text are deduplicated in a separate pass, so only those rows need sorting.
    """
    canonical = _find_duplicate_groups(docs, similarity).filter(
        col("first") == _dedup_sort_key()
    )
    canonical = stored(
        canonical.groupBy(*KEY).agg((count("*") > 1).alias("repeated")),
        "first-of-groups",
    )
    deduped = with_findings(docs, canonical).filter("not repeated")
    duplicate_keys = canonical.filter("repeated")
    if not duplicate_keys.isEmpty():
        duplicates = with_findings(docs, duplicate_keys).filter("repeated")
        deduped = deduped.unionByName(
            top_n_per_group(duplicates, KEY, [xxhash64(col("document").cast("string"))])
        )
    return deduped.select("document.*")


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        join = _JaccardJoin(docs, similarity, scratch)
        nodes = scratch.store(
            with_root(
                join.nodes.select("node", "digest", "first"),
                join.forest(),
                "node",
                "root",
            )
        )
        canonical = scratch.store(
            nodes.groupBy("root").agg(F.min("first").alias("first"))
        )
        return stored(
            join.labelled(nodes.drop("first").join(canonical, "root")),
            "near-copy-groups",
        )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("nameless"), *KEY)


def _salt_bucket(seed: int) -> Column:
    """Pick one of ``heats`` salt buckets. A node uses one hash for all its n-grams, so its candidates stay the same."""
    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), "node"), 32) / 2**32
    return floor(hash_fraction * coalesce("heats", lit(1)))


def _parity_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance of two parity bitmaps, after XOR-folding the longer to the length of the shorter."""
    width = least(size(left), size(right))
    zero = lit(0).cast("long")

    def xor_fold(words: Column, start: Column) -> Column:
        indices = sequence(start, size(words) - 1, width)
        return aggregate(indices, zero, lambda acc, index: acc.bitwiseXOR(words[index]))

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(xor_fold(left, index).bitwiseXOR(xor_fold(right, index)))

    return aggregate(sequence(lit(0), width - 1), zero, add_word_distance)


class _JaccardJoin:
    """Intermediate tables of a join. Aggregates are materialized before being joined back, so hot keys can be split."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch):
        self.similarity = similarity
        self.scratch = scratch
        texts = docs.select(
            *key_columns(), coalesce(doc_id(), lit(0)).alias("owner"), text_or_empty()
        )
        exclusive_counts = scratch.store(
            _exclusive_ngram_counts(texts, similarity.shingle_words)
        )
        self.sets = scratch.store(
            null_safe_left_join(texts, exclusive_counts, ["owner"]).mapInArrow(
                partial(_build_segmented_sets, similarity=similarity),
                "doc_id long, text_hash long, n_shingles long, digest binary, "
                "segments array<array<long>>, parities array<long>",
            )
        )
        distinct_sets = self.sets.filter("digest is not null").groupBy(
            "digest", col("n_shingles").alias("size")
        )
        content_aggs = [first(name).alias(name) for name in ("segments", "parities")]
        distinct_sets = distinct_sets.agg(
            F.min(_dedup_sort_key()).alias("first"), *content_aggs
        )
        self.nodes = scratch.store(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        self.prefixes = scratch.store(self._prefixes())

    def forest(self) -> DataFrame:
        """Compute connected components without comparing all pairs within a near-duplicate group.

        Each node is first compared with its highest-typicality candidate. After that, only cross-component pairs
        matter. Hot n-grams with many such pairs are salted into small buckets, whose matches merge most components
        even if a group has no central node. Buckets grow each pass until one covers the n-gram, so no match is lost.
        """
        forest = compress_paths(
            self.verified(self.pairs_with_leaders()).selectExpr(
                "node", "partner as root"
            ),
            self.scratch,
        )
        prefixes = self.prefixes
        bucket_size = _RIVALS
        probe_count = expr("double(count_if(root != largest))")
        while True:
            candidates = self.contested(with_root(prefixes, forest, "node", "root"))
            cost_aggs = ceil(probe_count / bucket_size).alias("heats"), (
                probe_count * count("*")
            ).alias("pairs")
            hot_keys = self.scratch.store(
                candidates.groupBy("shingle").agg(*cost_aggs).filter("heats > 1")
            )
            if (hot_keys.agg(F.sum("pairs")).first()[0] or 0) <= _PAIRS_WORTH_A_PASS:
                return merge_components(
                    forest, self.verified(self.pairs_across(candidates)), self.scratch
                )
            salted = self.scratch.store(
                candidates.join(hot_keys, "shingle", "left").withColumn(
                    "heat", _salt_bucket(bucket_size)
                )
            )
            forest = merge_components(
                forest, self.verified(self.pairs_across(salted, "heat")), self.scratch
            )
            prefixes = salted.filter("heats > 1").select(*prefixes.columns)
            bucket_size = bucket_size * _RIVALS

    def pairs_with_leaders(self) -> DataFrame:
        """Build a forest by pairing each node with the most typical one sharing a prefix n-gram, unless that is itself."""
        rank_key = struct("typicality", "node", "size", "left")
        leaders = self.scratch.store(
            self.prefixes.groupBy("shingle").agg(F.max(rank_key).alias("leader"))
        )
        pairs = self.prefixes.join(leaders, "shingle").withColumn(
            "partner_size", col("leader.size")
        )
        pairs = pairs.filter("node != leader.node").filter(
            self.similarity.reached(least("left", "leader.left"))
        )
        return pairs.groupBy("node").agg(F.max("leader")["node"].alias("partner"))

    def contested(self, prefixes: DataFrame) -> DataFrame:
        """Keep prefix rows whose n-gram spans several components, adding the root of its ``largest`` component.

        Nodes that cannot match even the smallest set with that n-gram, such as pages sharing a template, are dropped.
        """
        components = prefixes.groupBy("shingle", "root").agg(
            count("*").alias("nodes"), F.min("size").alias("size")
        )
        shingle_stats = components.groupBy("shingle").agg(
            count("*").alias("trees"),
            max_by("root", "nodes").alias("largest"),
            F.min("size").alias("partner_size"),
        )
        candidates = prefixes.join(
            self.scratch.store(shingle_stats.filter("trees > 1").drop("trees")),
            "shingle",
        )
        return self.scratch.store(
            candidates.filter(self.similarity.reached(col("left"))).drop("partner_size")
        )

    def pairs_across(self, candidates: DataFrame, *extra_keys: str) -> DataFrame:
        """Generate cross-component candidate pairs by self-joining on the n-gram and ``extra_keys``.

        For each n-gram, only nodes outside its largest component probe for partners, which skips all pairs inside it.
        """
        join_keys = ["shingle", *extra_keys]
        partners = candidates.selectExpr(
            *join_keys,
            "node as partner",
            "root as partner_root",
            "size as partner_size",
            "left as partner_left",
        )
        pairs = candidates.filter("root != largest").join(partners, join_keys)
        pairs = pairs.filter("partner_root = largest or partner_root < root")
        pairs = pairs.filter(self.similarity.reached(least("left", "partner_left")))
        pairs = pairs.selectExpr(
            "greatest(node, partner) as node", "least(node, partner) as partner"
        ).distinct()
        return self.plausible(pairs)

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs that could meet the threshold, given at least one unshared n-gram per differing parity bit."""
        nodes = self.nodes.select("node", "size", "parities")
        joined = pairs.join(nodes, "node").join(
            nodes.toDF("partner", "partner_size", "partner_parities"), "partner"
        )
        distance = _parity_hamming_distance(col("parities"), col("partner_parities"))
        max_overlap = shiftright(col("size") + col("partner_size") - distance, 1)
        return joined.filter(self.similarity.reached(max_overlap)).select(
            "node", "partner"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps and return the pairs that meet the threshold, with their ``jaccard``."""
        pairs = self.scratch.store(pairs)
        segments = self.nodes.select(
            "node", "size", posexplode("segments").alias("fragment", "segment")
        )
        segments = segments.filter(size("segment") > 0)
        partner_segments = segments.toDF(
            "partner", "partner_size", "fragment", "partner_segment"
        )
        joined = pairs.join(segments, "node").join(
            partner_segments, ["partner", "fragment"]
        )
        partial_overlap = size(array_intersect("segment", "partner_segment"))
        overlaps = joined.groupBy("node", "partner", "size", "partner_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        edges = overlaps.filter(self.similarity.reached(col("overlap")))
        jaccard = expr("overlap / (size + partner_size - overlap) as jaccard")
        return self.scratch.store(edges.select("node", "partner", jaccard))

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """Label each document with its node's representative (``first``), or with its own key if it has no node."""
        members = self.sets.drop("segments")
        matched = members.filter("digest is not null").join(
            nodes.select("digest", "first"), "digest"
        )
        return matched.unionByName(
            members.filter("digest is null").withColumn("first", _dedup_sort_key())
        ).drop("digest")

    def _prefixes(self) -> DataFrame:
        """Return each node's prefix: its shared n-grams, rarest first, while enough are ``left`` to meet the threshold.

        A node's ``typicality`` is the mean frequency of its n-grams; it is highest for the source of many variants.
        """
        postings = self.nodes.select(
            "node", "size", explode(flatten("segments")).alias("shingle")
        )
        frequencies = self.scratch.store(
            postings.groupBy("shingle").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        node_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = postings.join(frequencies, "shingle").select(
            "shingle",
            "node",
            "size",
            row_number().over(frequency_window).cast("long").alias("left"),
            (F.sum("count").over(node_window) / col("size")).alias("typicality"),
        )
        return ranked.filter(100 * col("left") >= self.similarity.percent * col("size"))


def _exclusive_ngram_counts(texts: DataFrame, width: int) -> DataFrame:
    """For each ``owner`` with exactly one row, compute a lower bound on its n-grams that occur in no other row.

    Only fragments in the first half of the n-gram ordering are counted, which prunes most documents at half the
    shuffle cost. The remaining documents are processed with all their n-grams.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(shuffle_partitions, text_bytes // (2 * _TEXT_BYTES_PER_TASK))
    postings = texts.select("owner", "text").mapInArrow(
        partial(_emit_prefix_fragments, width=width, leading=n_tasks),
        "fragment int, shingles array<long>, owners array<long>, shared array<long>",
    )
    per_fragment = postings.repartitionById(n_tasks, "fragment").mapInArrow(
        partial(_count_exclusive_ngrams, shards=n_tasks),
        "shard int, owners array<long>, counts array<int>",
    )
    per_owner = per_fragment.repartitionById(n_tasks, "shard").mapInArrow(
        _sum_exclusive_counts, "owner long, private long"
    )
    combined = per_owner.unionByName(
        texts.select("owner", lit(1).alias("rows")), allowMissingColumns=True
    )
    counts = combined.groupBy("owner").agg(
        F.sum("private").alias("private"), F.sum("rows").alias("rows")
    )
    return counts.filter("rows = 1").drop("rows")


def _emit_prefix_fragments(
    batches: Iterator[pa.RecordBatch], width: int, leading: int
) -> Iterator[pa.RecordBatch]:
    """For each block and fragment, emit the single-owner n-grams and the deduplicated ``shared`` n-grams."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks(_COUNTING_BLOCK_BYTES):
            sets = ShingleSets.of(texts, width)
            order = np.flatnonzero(assign_fragments(sets.shingles, 2) == 0)
            order = order[np.argsort(sets.shingles[order])]
            shingles = sets.shingles[order]
            owners = batch["owner"].to_numpy()[rows][sets.owners[order]]
            fragments = assign_fragments(shingles, 2 * leading)
            is_run_start = run_start_mask(shingles)
            offsets = _run_bounds(fragments)
            is_unique = alone(is_run_start)
            is_shared = is_run_start & ~is_unique
            yield pa.record_batch(
                {
                    "fragment": fragments[offsets[:-1]].astype(np.int32),
                    "shingles": to_list_array(
                        lengths_to_offsets(is_unique)[offsets],
                        shingles[is_unique].view(np.int64),
                    ),
                    "owners": to_list_array(
                        lengths_to_offsets(is_unique)[offsets], owners[is_unique]
                    ),
                    "shared": to_list_array(
                        lengths_to_offsets(is_shared)[offsets],
                        shingles[is_shared].view(np.int64),
                    ),
                }
            )


def _count_exclusive_ngrams(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Count a fragment's exclusive n-grams per owner. Owners are distinct, so they are packed one row per shard."""
    if columns := _flatten_list_columns(batches, "shingles", "owners", "shared"):
        shingles, owners, shared = columns
        shingles = np.concatenate([shingles, shared])
        order = np.argsort(shingles)
        unique_indices = order[alone(run_start_mask(shingles[order]))]
        owners, counts = np.unique(
            owners[unique_indices[unique_indices < len(owners)]], return_counts=True
        )
        shard = (mix64(owners.view(np.uint64)) % shards).astype(np.int32)
        order = np.argsort(shard, stable=True)
        offsets = _run_bounds(shard[order])
        packed = {
            "owners": to_list_array(offsets, owners[order]),
            "counts": to_list_array(offsets, counts[order].astype(np.int32)),
        }
        yield pa.record_batch({"shard": shard[order[offsets[:-1]]]} | packed)


def _sum_exclusive_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if columns := _flatten_list_columns(batches, "owners", "counts"):
        owners, indices = np.unique(columns[0], return_inverse=True)
        yield pa.record_batch(
            {
                "owner": owners,
                "private": np.bincount(indices, columns[1]).astype(np.int64),
            }
        )


def _flatten_list_columns(
    batches: Iterator[pa.RecordBatch], *names: str
) -> list[np.ndarray]:
    """Flatten each named list column of a partition into one array. Return an empty list for an empty partition."""
    elements = [
        [batch[name].flatten().to_numpy() for name in names] for batch in batches
    ]
    return [np.concatenate(column) for column in zip(*elements)]


def _run_bounds(values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def _build_segmented_sets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit the size of every set, plus the digest, segments and parities of the sets that can still match."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).blocks():
            sets = ShingleSets.of(texts, similarity.shingle_words)
            max_overlap = sets.sizes - batch["private"][rows].fill_null(0).to_numpy()
            candidates = sets.only(100 * max_overlap >= similarity.percent * sets.sizes)
            columns = {
                "n_shingles": sets.sizes,
                "digest": candidates.digests(),
                "segments": candidates.segments(similarity.fragments),
                "parities": candidates.parities(),
            }
            yield pa.record_batch({name: batch[name][rows] for name in KEY} | columns)
