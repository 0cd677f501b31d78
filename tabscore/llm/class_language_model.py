"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every training word is counted
exactly and assigned a class from its own contexts by exchange clustering. Counts and classes are kept in a distributed
table. Only out-of-vocabulary (OOV) words fall back to a class based on their suffix.

Only a lexicon of the most frequent words is broadcast, with long words stored as digests. It includes every word
frequent enough to overflow a shard; there are fewer such words than shards. Counts and classes for all other words
are looked up with a join.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    sha2,
    unhex,
    when,
)

from tabscore.llm.documents import doc_id, text_or_empty
from tabscore.llm.exchange import exchange_classes
from tabscore.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, to_message_batch
from tabscore.llm.scratch import Scratch, stored
from tabscore.llm.texts import (
    Parts,
    Texts,
    lengths_to_offsets,
    to_list_array,
    make_text_udf,
    records,
    mix64,
)
from tabscore.llm.word_graph import ShardLayout, WordGraph
from tabscore.session import shard_count

# Longer words are stored in the lexicon as a space, which no word contains, followed by their SHA-256 digest.
_SPELLED_BYTES = 64
_SUFFIX_BYTES = 3
_WORD_COUNT_BLOCK_BYTES = 8 << 20
_BIGRAM_BLOCK_BYTES = 4 << 20
_SCORING_BLOCK_BYTES = 4 << 20
_SHARD_TOKENS = 1 << 18, 1 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model settings. ``listed_words`` splits lookups between the broadcast and the join; it does not affect scores.

    All words are clustered: each pass reassigns the ``hub_words`` most frequent sequentially, then the rest in
    parallel. Any word whose count exceeds the tokens per shard is also a hub, so that its bigrams are split up.
    ``fan_out`` caps how many ways a text block or shard is split in one shuffle; it does not affect scores either.
    """

    classes: int = 64
    hub_words: int = 4096
    endings: int = 2048
    listed_words: int = 1 << 18
    added_count: float = 0.1
    backoff_weight: float = 0.1
    fan_out: int = FAN_OUT


class _Lexicon(NamedTuple):
    """The most frequent words, sorted by descending count."""

    words: pa.Array
    counts: np.ndarray

    def places(self, words: Texts) -> np.ndarray:
        """Return the lexicon index of each word, or -1 if it is missing."""
        lookup_keys, is_long = words.arrow(), words.lengths > _SPELLED_BYTES
        if is_long.any():
            digests = [
                b" " + hashlib.sha256(word).digest()
                for word in lookup_keys.filter(is_long).to_pylist()
            ]
            lookup_keys = pc.replace_with_mask(
                lookup_keys, is_long, pa.array(digests, lookup_keys.type)
            )
        return (
            pc.index_in(lookup_keys, self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def keys(self, words: Texts) -> np.ndarray:
        """Return each word's 1-based lexicon index or, if it is missing, a fingerprint greater than any index."""
        indices = self.places(words)
        return np.where(
            indices < 0,
            (words.fingerprints() >> 2 | 1 << 62).astype(np.int64),
            indices + 1,
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted class-based bigram model. ``vocabulary`` holds the ``count`` and ``word_class`` of every ``word``.

    ``ending_classes`` gives the class of OOV words by suffix hash. ``train_tokens`` and ``distinct_tokens`` include
    the end token.
    """

    settings: ModelSettings
    vocabulary: DataFrame
    lexicon: _Lexicon
    listed_classes: np.ndarray
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray
    train_texts: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame, settings: ModelSettings = ModelSettings()) -> Self:
        """Fit the model, treating null text as empty. Duplicate rows all count; empty input gives a uniform model.

        Within each class, additive smoothing adds ``added_count`` to every word and to one unknown word. Transitions
        are interpolated with the class prior by ``backoff_weight``, with extra smoothing after rare classes. Words
        with equal counts are reassigned in the byte order of their lexicon entries, and ties between classes go to
        the lowest class id. Extra columns are ignored regardless of name.
        """
        spark = docs.sparkSession
        texts = docs.select(text_or_empty())
        with Scratch(spark, "bigrams") as scratch:
            counts = texts.mapInArrow(_count_words, "word binary, count long")
            counts = scratch.store(
                counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            layout = _plan_layout(counts, settings)
            lexicon = _build_lexicon(
                counts, max(settings.listed_words, layout.hubs - 1)
            )
            lexicon_bc = spark.sparkContext.broadcast(tuple(lexicon))
            bigrams = texts.mapInArrow(
                partial(_count_bigrams, lexicon=lexicon_bc, layout=layout),
                MESSAGE_SCHEMA,
            )
            classes, class_bigrams = exchange_classes(
                WordGraph.store(bigrams, layout, scratch), settings.classes, scratch
            )
            classes = scratch.store(classes)
            add_features = partial(
                _add_word_features, lexicon=lexicon_bc, endings=settings.endings
            )
            word_features = counts.mapInArrow(
                add_features, "word binary, count long, key long, ending long"
            )
            vocabulary = stored(
                word_features.join(classes.hint("shuffle_hash"), "key").drop("key"),
                "vocabulary",
            )
            lexicon_classes = (
                classes.filter(col("key").between(1, len(lexicon.words)))
                .toArrow()
                .sort_by("key")
            )
        frequencies = class_bigrams.sum(axis=1)
        suffix_counts = _spellings(vocabulary, settings)
        train_texts = int(frequencies[0])
        masses = frequencies + settings.added_count * suffix_counts.sum(axis=0)
        masses += settings.added_count
        prior = masses / masses.sum()
        smoothed = (class_bigrams + len(prior) * prior) / (
            class_bigrams.sum(axis=1, keepdims=True) + len(prior)
        )
        transitions = (
            1 - settings.backoff_weight
        ) * smoothed + settings.backoff_weight * prior
        n_tokens = int(frequencies.sum())
        n_distinct = int(suffix_counts.sum()) + (train_texts > 0)
        class_maps = lexicon_classes["word_class"].to_numpy(), _fit_suffix_classes(
            suffix_counts, class_bigrams, transitions / masses
        )
        return cls(
            settings,
            vocabulary,
            lexicon,
            *class_maps,
            transitions,
            masses,
            train_texts,
            n_tokens,
            n_distinct,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in vocabulary), ``score`` (log10 probability) and ``perplexity`` per row.

        ``base_score`` is the log10 probability under a unigram model with the same additive smoothing. Null text is
        treated as empty, so it has only the end token. Text is never truncated. Duplicate rows and rows with a null
        id are scored individually, and empty input produces empty output.
        """
        added = self.settings.added_count
        lexicon = docs.sparkSession.sparkContext.broadcast(tuple(self.lexicon))
        steps = np.log10(self.transitions / self.class_masses)
        class_maps = {
            "listed_classes": self.listed_classes,
            "ending_classes": self.ending_classes,
        }
        score_udf = make_text_udf(
            partial(
                _score_lexicon_words,
                lexicon=lexicon,
                steps=steps,
                added=added,
                **class_maps,
            ),
            "n_words long, class_term double, listed_term double, unlisted array<binary>, frames array<int>",
            _SCORING_BLOCK_BYTES,
        )

        def score_transitions(frames: pa.Array, vocab_matches: pa.Array) -> pa.Array:
            return _score_out_of_lexicon_transitions(frames, vocab_matches, steps)

        with Scratch(docs.sparkSession, "scoring") as scratch:
            df = docs.select(doc_id(), score_udf(col("text")).alias("terms"))
            df = scratch.store(
                df.select(
                    "doc_id", "terms.*", monotonically_increasing_id().alias("row")
                )
            )
            vocab_matches = df.select(
                "row", posexplode("unlisted").alias("at", "word")
            ).join(self.vocabulary, "word")
            # Cast to decimal so the sum does not depend on aggregation order.
            gain = log10((col("count") + added) / added).cast("decimal(18, 15)")
            matches_by_row = vocab_matches.groupBy("row").agg(
                count("*").alias("n_found"),
                F.sum(gain).cast("double").alias("gain"),
                collect_list(
                    col("at").cast("long") * len(steps) + col("word_class")
                ).alias("found"),
            )
            df = df.withColumn("unlisted", F.size("unlisted")).join(
                matches_by_row, "row", "left"
            )
            out_of_lexicon_term = arrow_udf(score_transitions, "double")(
                "frames", coalesce("found", array())
            )
            df = df.withColumn("class_term", col("class_term") + out_of_lexicon_term)
            return stored(
                self._totals(df.fillna(0, ["n_found", "gain"])), "language-scores"
            )

    def _totals(self, df: DataFrame) -> DataFrame:
        added = self.settings.added_count
        n_tokens = col("n_words") + 1
        n_out_of_lexicon = col("unlisted")
        word_term = (
            col("listed_term") + n_out_of_lexicon * math.log10(added) + col("gain")
        )
        count_term = word_term + math.log10(self.train_texts + added)
        score = count_term + col("class_term")
        return df.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                col("n_words")
                - n_out_of_lexicon
                + col("n_found")
                + int(self.train_texts > 0)
            ).alias("n_known"),
            (
                count_term
                - n_tokens
                * math.log10(self.train_tokens + added * (self.distinct_tokens + 1))
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )


def hash_suffixes(words: Texts, endings: int) -> np.ndarray:
    """Hash the last bytes of each word into one of ``endings`` buckets."""
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffixes = words.octets()[words.bounds[1:] - suffix_lengths] >> (
        64 - 8 * suffix_lengths
    ).astype(np.uint64)
    return (mix64(suffixes) % endings).astype(np.int64)


def _plan_layout(vocabulary: DataFrame, settings: ModelSettings) -> ShardLayout:
    n_distinct, n_tokens = vocabulary.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_shards = shard_count(n_tokens, *_SHARD_TOKENS)
    n_hot_words = vocabulary.filter(col("count") > n_tokens // n_shards).count()
    return ShardLayout(
        1 + min(max(settings.hub_words, n_hot_words), n_distinct),
        n_shards,
        settings.fan_out,
    )


def _build_lexicon(vocabulary: DataFrame, size: int) -> _Lexicon:
    """Collect the ``size`` most frequent words, prefiltering with a count histogram so tasks send few extra rows."""
    bucket = floor(log2("count"))
    min_bucket = 0
    running_total = 0
    for min_bucket, n_words in sorted(
        vocabulary.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) >= size:
            break
    digest = concat(lit(b" "), unhex(sha2("word", 256)))
    lookup_key = when(length("word") > _SPELLED_BYTES, digest).otherwise(col("word"))
    candidates = vocabulary.filter(bucket >= min_bucket).withColumn("word", lookup_key)
    top_words = candidates.orderBy(desc("count"), "word").limit(size).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    return _Lexicon(words, top_words["count"].to_numpy())


def _add_word_features(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, endings: int
) -> Iterator[pa.RecordBatch]:
    # Each lookup rehashes the whole lexicon, so combine batches to amortize the cost.
    for batch_group in batched(batches, 16):
        batch = pa.concat_batches(batch_group)
        words = Texts.of(batch["word"])
        batch = batch.append_column(
            "key", pa.array(_Lexicon(*lexicon.value).keys(words))
        )
        yield batch.append_column("ending", pa.array(hash_suffixes(words, endings)))


def _spellings(vocabulary: DataFrame, settings: ModelSettings) -> np.ndarray:
    """Count distinct words by suffix bucket and class."""
    counts = vocabulary.groupBy("ending", "word_class").count().toArrow()
    suffix_counts = np.zeros((settings.endings, settings.classes + 1))
    suffix_counts[counts["ending"].to_numpy(), counts["word_class"].to_numpy()] = (
        counts["count"].to_numpy()
    )
    return suffix_counts


def _fit_suffix_classes(
    suffix_counts: np.ndarray, class_bigrams: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Pick the class with the best expected score for an OOV word that behaves like known words with its suffix."""
    scores = (
        class_bigrams.T @ np.log(steps) + class_bigrams @ np.log(steps).T
    ) / np.maximum(class_bigrams.sum(axis=1), 1)[:, None]
    # Smooth each suffix bucket with one average word, since some buckets are empty.
    smoothed_counts = suffix_counts + suffix_counts.sum(axis=0) / max(
        suffix_counts.sum(), 1
    )
    return 1 + (smoothed_counts @ scores)[:, 1:].argmax(axis=1)


def _iter_word_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = _WORD_COUNT_BLOCK_BYTES
) -> Iterator[Iterator[Parts]]:
    """Yield blocks of words for map-side aggregation, each tokenized lazily in small chunks."""
    for batch in batches:
        for _, block in Texts.of(batch["text"]).blocks(block_bytes):
            yield (texts.lowered().words() for _, texts in block.blocks())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_word_blocks(batches):
        counts = pc.value_counts(
            pa.chunked_array([words.spellings.arrow() for words in block])
        )
        yield pa.record_batch(
            {
                "word": counts.field("values").cast(pa.binary()),
                "count": counts.field("counts"),
            }
        )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    for block in map(list, _iter_word_blocks(batches, _BIGRAM_BLOCK_BYTES)):
        encoded = pa.concat_arrays(
            [words.spellings.arrow() for words in block]
        ).dictionary_encode()
        keys = np.append(0, _Lexicon(*lexicon.value).keys(Texts.of(encoded.dictionary)))
        end_offsets = np.cumsum(np.concatenate([words.counts for words in block]))
        yield to_message_batch(
            layout.bigram_parcels(
                keys, np.insert(encoded.indices.to_numpy() + 1, end_offsets, 0)
            )
        )


def _score_lexicon_words(
    texts: Texts,
    lexicon: Broadcast,
    listed_classes: np.ndarray,
    ending_classes: np.ndarray,
    steps: np.ndarray,
    added: float,
) -> pa.Array:
    """Return the score terms that involve only lexicon words, plus the out-of-lexicon words and their *frames*.

    A frame is the triple (previous class, suffix class, next class). Out-of-lexicon neighbours are marked with -1.
    """
    words = texts.lowered().words()
    local_lexicon = _Lexicon(*lexicon.value)
    indices = local_lexicon.places(words.spellings)
    classes, offsets = words.terminated(np.append(listed_classes, -1)[indices])
    emissions, _ = words.terminated(
        np.append(np.log10(local_lexicon.counts + added), 0)[indices]
    )
    misses = words.spellings.arrow().filter(indices < 0)
    miss_offsets = lengths_to_offsets(indices < 0)[words.bounds]
    prev_classes = np.roll(classes, 1)
    miss_positions = np.flatnonzero(classes < 0)
    suffix_classes = ending_classes[
        hash_suffixes(Texts.of(misses), len(ending_classes))
    ]
    frames = np.column_stack(
        [prev_classes[miss_positions], suffix_classes, classes[miss_positions + 1]]
    ).astype(np.int32)
    return records(
        n_words=words.counts,
        class_term=np.add.reduceat(
            np.pad(steps, (0, 1))[prev_classes, classes], offsets[:-1]
        ),
        listed_term=np.add.reduceat(emissions, offsets[:-1]),
        unlisted=to_list_array(miss_offsets, misses.cast(pa.binary())),
        frames=to_list_array(3 * miss_offsets, frames.ravel()),
    )


def _score_out_of_lexicon_transitions(
    frames: pa.Array, vocab_matches: pa.Array, steps: np.ndarray
) -> pa.Array:
    """Sum the class transition terms that involve out-of-lexicon words.

    ``vocab_matches`` packs the position and class of each in-vocabulary word into one integer.
    """
    prev_classes, classes, next_classes = (
        frames.flatten().to_numpy().reshape(-1, 3).T.copy()
    )
    sizes = frames.value_lengths().to_numpy() // 3
    positions, known_classes = np.divmod(vocab_matches.flatten().to_numpy(), len(steps))
    classes[
        np.repeat(
            lengths_to_offsets(sizes)[:-1], vocab_matches.value_lengths().to_numpy()
        )
        + positions
    ] = known_classes
    terms = steps[
        np.where(prev_classes < 0, np.roll(classes, 1), prev_classes), classes
    ] + np.where(next_classes < 0, 0, steps[classes, next_classes])
    return pa.array(
        np.bincount(np.repeat(np.arange(len(sizes)), sizes), terms, len(sizes)),
        pa.float64(),
    )
