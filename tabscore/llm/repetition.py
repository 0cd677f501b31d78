"""Quality rules that filter out repetitive texts, using metrics computed from each text's suffix array.

Suffixes with a common prefix of at least ``n`` words form an LCP interval of the suffix array, and each of them starts
a repeat of ``n`` words. The deepest interval containing a suffix gives the longest repeat starting there. The spans of
the maximal repeats are merged, and the rules limit both the fraction of the text they cover and the longest repeat.

Each text is evaluated independently, so the plan is a single scan with no shuffle. Words are split on ASCII whitespace
and compared exactly; occurrences of a repeat may overlap.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabscore.llm.documents import doc_id
from tabscore.llm.suffixes import build_lcp_array, build_suffix_array
from tabscore.llm.texts import Texts, make_text_udf, records, segment_sums

SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_passage_words long, longest_repeat long"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds, with lengths in words.

    Short phrases recur in normal prose, so they are allowed higher coverage than long passages.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_passage_percent: int = 30
    max_repeat_words: int = 200

    def base_failed(self, metrics: Column) -> Column:
        """Check whether a text is too short or exceeds the coverage limit for repeated phrases."""
        word_count = metrics["n_words"]
        return (word_count < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_phrase_percent * word_count
        )

    def kept(self, metrics: Column) -> Column:
        return (
            ~self.base_failed(metrics)
            & (
                100 * metrics["n_passage_words"]
                <= self.max_passage_percent * metrics["n_words"]
            )
            & (metrics["longest_repeat"] <= self.max_repeat_words)
        )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the repetition metrics and pass/fail flags for each row.

    ``word_chars`` counts the code points in words, ``n_symbols`` the ``SYMBOLS``, and ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line. ``n_repeat_words`` and ``n_passage_words`` count the words inside repeats of
    at least phrase or passage length respectively, including first occurrences.

    A null or empty text has all metrics 0 and is rejected as too short. Texts are never truncated. Duplicate rows and
    rows with a null id each get their own result. Empty input gives empty output.
    """
    metrics = col("measures")
    return docs.select(doc_id(), _metrics_column(rules).alias("measures")).select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_repetition``, preserving all input columns."""
    return docs.filter(rules.kept(_metrics_column(rules)))


def _metrics_column(rules: RepetitionRules) -> Column:
    phrase_words = rules.phrase_words
    passage_words = rules.passage_words
    return make_text_udf(
        lambda texts: _compute_metrics(texts, phrase_words, passage_words),
        _METRICS_SCHEMA,
    )(col("text"))


def _compute_metrics(texts: Texts, phrase_words: int, passage_words: int) -> pa.Array:
    words, lines = texts.words(), texts.lines()
    token_ids, offsets = words.terminated(words.numbered_per_text() + 1)
    repeat_lengths = _longest_repeats(token_ids)
    return records(
        n_words=words.counts,
        word_chars=np.diff(words.spellings.bounds[words.bounds])
        - texts.count_bytes(_UTF8_CONTINUATIONS),
        n_symbols=texts.count_bytes(SYMBOLS),
        n_dup_lines=lines.counts - lines.distinct_counts(),
        n_repeat_words=segment_sums(
            _repeat_coverage_mask(repeat_lengths, phrase_words), offsets
        ),
        n_passage_words=segment_sums(
            _repeat_coverage_mask(repeat_lengths, passage_words), offsets
        ),
        longest_repeat=np.maximum.reduceat(repeat_lengths, offsets[:-1]),
    )


def _longest_repeats(token_ids: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position: the depth of its innermost LCP interval."""
    suffix_array = build_suffix_array(token_ids)
    lcp = build_lcp_array(token_ids, suffix_array)
    repeat_lengths = np.zeros(len(token_ids), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by any repeat of at least ``min_length`` tokens."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )
