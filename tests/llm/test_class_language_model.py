import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabscore.llm.class_language_model import (
    ClassLanguageModel,
    ModelSettings,
    hash_suffixes,
)
from tabscore.llm.jobs import language_scores
from tabscore.llm.parcels import unpacked
from tabscore.llm.texts import Texts
from tabscore.llm.word_graph import WordGraph
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

END = b" end "


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def get_token_classes(
    model: ClassLanguageModel, tokens: list[bytes]
) -> dict[bytes, int]:
    suffix_classes = model.ending_classes[
        hash_suffixes(Texts.of(pa.array(tokens, pa.binary())), model.settings.endings)
    ]
    learned_classes = {
        bytes(row.word): row.word_class for row in model.vocabulary.collect()
    }
    return dict(zip(tokens, suffix_classes.tolist())) | learned_classes | {END: 0}


def reference_scores(
    train: list, rows: list, classes: dict[bytes, int], class_count: int
) -> list[tuple]:
    texts = [tokenize(text) for _, text in train]
    counts = Counter(token for text in texts for token in text)
    class_bigrams = Counter(
        (classes[a], classes[b]) for text in texts for a, b in zip([END, *text], text)
    )
    class_unigrams = Counter(classes[token] for token in counts.elements())
    # Every class except the END class reserves smoothing mass for one out-of-vocabulary word.
    masses = [0.0] + [0.1] * (class_count - 1)
    for token, count in counts.items():
        masses[classes[token]] += count + 0.1

    def bigram_probability(prev_token: bytes, token: bytes) -> float:
        prev_class = classes[prev_token]
        token_class = classes[token]
        prior = masses[token_class] / sum(masses)
        transition = (class_bigrams[prev_class, token_class] + class_count * prior) / (
            class_unigrams[prev_class] + class_count
        )
        return (
            (0.9 * transition + 0.1 * prior)
            * (counts[token] + 0.1)
            / masses[token_class]
        )

    results = []
    unigram_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in ((doc_id, tokenize(text)) for doc_id, text in rows):
        base_score = sum(
            math.log10((counts[token] + 0.1) / unigram_total) for token in text
        )
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in zip([END, *text], text)
        )
        known_count = sum(token in counts for token in text)
        results.append(
            (
                doc_id,
                len(text),
                known_count,
                base_score,
                score,
                10 ** (-score / len(text)),
            )
        )
    return results


@pytest.mark.parametrize("listed_words", [20, 10_000])
def test_scores_match_reference_regardless_of_listed_words(table, listed_words):
    train = [
        (seed, random_text(seed, 10 * seed, 20 + 20 * seed)) for seed in range(20)
    ] + edge_case_rows()
    rows = [*train, (50, "NEVER seen ax"), (51, random_text(51, 100_000, 900))]
    settings = ModelSettings(
        classes=4, hub_words=20, endings=8, listed_words=listed_words
    )
    model = ClassLanguageModel.fit(table(DOCS_SCHEMA, train), settings)
    classes = get_token_classes(
        model, list({token for _, text in rows for token in tokenize(text)})
    )
    scores = model.score(
        with_conflicting_columns(
            table(DOCS_SCHEMA, rows), "row", "word", "score", "terms"
        )
    )
    assert_rows(scores, reference_scores(train, rows, classes, 5))
    assert model.transitions.sum(axis=1) == pytest.approx(np.ones(5))


def test_exchange_clustering_recovers_parts_of_speech(table):
    pos_groups = [
        ["the", "a", "some", "no"],
        ["cat", "dog", "bird", "fish", "cow"],
        ["runs", "eats", "sleeps"],
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choice(group) for group in pos_groups * 5))
        for doc_id in range(200)
    ]
    model = ClassLanguageModel.fit(table(DOCS_SCHEMA, rows), ModelSettings(classes=3))
    classes = get_token_classes(
        model, [word.encode() for group in pos_groups for word in group]
    )
    assert sorted(
        sorted({classes[word.encode()] for word in group}) for group in pos_groups
    ) == [[1], [2], [3]]
    scores = dict(
        model.score(table(DOCS_SCHEMA, [(1, "a cow eats"), (2, "eats cow a")]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[1] > scores[2] + 3


def test_rare_words_with_same_suffix_are_clustered_by_context(table):
    correct = ["the n{}ing fell", "we v{}ing it"]
    swapped = ["the v{}ing fell", "we n{}ing it"]
    train = [
        (doc_id, template.format(doc_id))
        for doc_id in range(6000)
        for template in correct
    ]
    model = ClassLanguageModel.fit(table(DOCS_SCHEMA, train), ModelSettings(classes=6))
    swapped_df = table(
        DOCS_SCHEMA,
        [
            (doc_id, template.format(doc_id))
            for doc_id in range(6000)
            for template in swapped
        ],
    )
    assert (
        model.score(table(DOCS_SCHEMA, train)).toPandas().score.min()
        > model.score(swapped_df).toPandas().score.max() + 2
    )


@pytest.mark.parametrize("fan_out", [3, 256])
def test_classes_are_independent_of_sharding(table, monkeypatch, fan_out):
    train = [(seed, random_text(seed, 10 * seed, 20 + 20 * seed)) for seed in range(20)]
    baseline_model = ClassLanguageModel.fit(
        table(DOCS_SCHEMA, train), ModelSettings(classes=4, hub_words=20)
    )
    monkeypatch.setattr("tabscore.llm.class_language_model._SHARD_TOKENS", (300, 300))
    settings = ModelSettings(classes=4, hub_words=20, listed_words=30, fan_out=fan_out)
    sharded_model = ClassLanguageModel.fit(table(DOCS_SCHEMA, train), settings)
    classes = get_token_classes(baseline_model, [])
    assert get_token_classes(sharded_model, []) == classes
    assert_rows(
        sharded_model.score(table(DOCS_SCHEMA, train)),
        reference_scores(train, train, classes, 5),
    )


def test_hot_words_do_not_skew_shards_regardless_of_length_or_count(table, monkeypatch):
    short_word = "the"
    long_word = "=" * 65
    shard_sizes = Counter()
    original_store = WordGraph.store
    train = [
        (
            seed,
            random_text(seed, 100).replace(
                " ", f" {long_word if seed % 2 else short_word} "
            ),
        )
        for seed in range(60)
    ]

    def store_spy(bigrams, *args):
        for row in bigrams.collect():
            shard_sizes[row.shard] += len(unpacked(row.data)[0])
        return original_store(bigrams, *args)

    monkeypatch.setattr("tabscore.llm.class_language_model._SHARD_TOKENS", (600, 600))
    monkeypatch.setattr(WordGraph, "store", store_spy)
    model = ClassLanguageModel.fit(
        table(DOCS_SCHEMA, train), ModelSettings(classes=2, hub_words=1, listed_words=1)
    )
    assert len(shard_sizes) == 20 and max(shard_sizes.values()) < 1.5 * min(
        shard_sizes.values()
    )
    rows = [*train[:2], (60, f"{long_word}= {long_word} {long_word[1:]}")]
    classes = get_token_classes(model, tokenize(rows[-1][1]))
    assert_rows(
        model.score(table(DOCS_SCHEMA, rows)), reference_scores(train, rows, classes, 3)
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    held_out = language_scores(spark, medium_data).where("held_out").toPandas()
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_empty_input(table):
    model = ClassLanguageModel.fit(table(DOCS_SCHEMA, []))
    assert model.score(table(DOCS_SCHEMA, [])).collect() == []
    assert_rows(
        model.score(table(DOCS_SCHEMA, [(1, "a")])),
        [(1, 2, 0, 0.0, 2 * math.log10(1 / 65), 65.0)],
    )
