"""Feature extraction for the quality ranker. Features are computed from the full text and depend on nothing else."""

import string

import numpy as np

from tabscore.llm.shingles import ShingleSets
from tabscore.llm.texts import Texts

_WORD_BUCKETS = 128
_LONG_WORD_BYTES = 15
# Byte categories whose relative frequencies are features. The last is a catch-all for any other byte.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
    "",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_BYTE_KINDS) if chr(code) in chars),
        len(_BYTE_KINDS) - 1,
    )
    for code in range(256)
)

FEATURE_COUNT = len(_BYTE_KINDS) + _LONG_WORD_BYTES + _WORD_BUCKETS + 5


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return one feature row per text: character, word length and hashed word distributions, repetition and length.

    Relative frequencies are square-root transformed to stabilize their variance. An empty text gives all zeros.
    """
    words = texts.lowered().words()
    lines = texts.lines()
    byte_kinds = np.frombuffer(texts.data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    word_buckets = (words.spellings.fingerprints() % _WORD_BUCKETS).astype(np.int64)
    trigram_counts = np.maximum(words.counts - 2, np.sign(words.counts))
    return np.column_stack(
        [
            _sqrt_frequencies(byte_kinds, texts.lengths, len(_BYTE_KINDS)),
            _sqrt_frequencies(
                np.minimum(words.spellings.lengths, _LONG_WORD_BYTES) - 1,
                words.counts,
                _LONG_WORD_BYTES,
            ),
            _sqrt_frequencies(word_buckets, words.counts, _WORD_BUCKETS),
            _duplicate_fraction(words.distinct_counts(), words.counts),
            _duplicate_fraction(ShingleSets.of(texts, 3).sizes, trigram_counts),
            _duplicate_fraction(lines.distinct_counts(), lines.counts),
            np.log1p(words.counts) / 10,
            np.log1p(words.counts / np.maximum(lines.counts, 1)) / 10,
        ]
    )


def _sqrt_frequencies(
    categories: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(counts)) * width, counts) + categories
    histograms = np.bincount(flat_indices, minlength=len(counts) * width).reshape(
        -1, width
    )
    return np.sqrt(histograms / np.maximum(counts, 1)[:, None])


def _duplicate_fraction(distinct_counts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - distinct_counts) / np.maximum(counts, 1)
