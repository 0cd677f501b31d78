"""Word n-gram (shingle) sets for texts, globally ordered by 64-bit fingerprint."""

import hashlib
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tabscore.llm.texts import (
    Texts,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    concat_ranges,
    mix64,
    segment_sums,
)


class ShingleSets(NamedTuple):
    """Sorted, distinct shingles for a batch of texts. The set for text ``i`` is ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> Self:
        """Build the sets of ``width``-word shingles after lowercasing A-Z and splitting on ASCII whitespace.

        A non-blank text with fewer than ``width`` words produces a single shingle.
        """
        words = texts.lowered().words()
        # Zero-pad each text so that a short text still fills one shingle.
        padded = np.insert(
            words.spellings.fingerprints(), np.repeat(words.bounds[1:], width - 1), 0
        )
        ngram_hashes = padded
        for offset in range(1, width):
            ngram_hashes = mix64(ngram_hashes[:-1]) + padded[offset:]
        counts = words.counts - np.clip(words.counts, 1, width) + 1
        shingles = ngram_hashes[
            concat_ranges(
                words.bounds[:-1] + (width - 1) * np.arange(texts.size), counts
            )
        ]
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[bounds[:-1][counts > 0]] = True
        return cls(
            shingles[distinct_mask],
            lengths_to_offsets(segment_sums(distinct_mask, bounds)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def only(self, mask: np.ndarray) -> Self:
        """Return a copy in which every set not selected by ``mask`` is empty."""
        return type(self)(
            self.shingles[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes * mask),
        )

    def digests(self) -> pa.Array:
        """Return the SHA-256 digest of each set, or null for an empty set."""
        sets = np.split(self.shingles, self.bounds[1:-1])
        return pa.array(
            [
                hashlib.sha256(members).digest() if len(members) else None
                for members in sets
            ],
            pa.binary(),
        )

    def parities(self) -> pa.Array:
        """Return a parity bitmap per set, where each bit marks a hash bucket with an odd number of shingles.

        A set has at least as many buckets as shingles. The number of 64-bit words is a power of two, so a longer
        bitmap can be XOR-folded to the length of a shorter one. An empty set has an empty bitmap.
        """
        num_words = (self.sizes > 0) << np.ceil(
            np.log2(np.maximum(self.sizes / 64, 1))
        ).astype(np.int64)
        bounds = lengths_to_offsets(num_words)
        set_ids = self.owners
        shingles = self.shingles.view(np.int64)
        bitmaps = np.zeros(bounds[-1], np.int64)
        np.bitwise_xor.at(
            bitmaps,
            bounds[set_ids] + (shingles >> 6 & num_words[set_ids] - 1),
            1 << (shingles & 63),
        )
        return to_list_array(bounds, bitmaps)

    def segments(self, num_fragments: int) -> pa.Array:
        """Split each set into one list of shingles per fragment."""
        segment_ids = self.owners * num_fragments + assign_fragments(
            self.shingles, num_fragments
        )
        id_bounds = np.arange(len(self.sizes) * num_fragments + 1)
        return to_list_array(
            id_bounds[::num_fragments],
            to_list_array(
                np.searchsorted(segment_ids, id_bounds), self.shingles.view(np.int64)
            ),
        )


def assign_fragments(shingles: np.ndarray, num_fragments: int) -> np.ndarray:
    """Return each shingle's fragment index, range-partitioning the hash space into ``num_fragments`` equal parts."""
    return ((shingles >> 32) * np.uint64(num_fragments) >> 32).astype(np.int64)
