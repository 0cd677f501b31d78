"""Bit-sliced Bloom signatures for a block of documents (Faloutsos and Chan, 1988; Goodwin et al., 2017).

A document's signature is a Bloom filter of *keys*: one per term, plus one for each further threshold in ``LEVELS``
that the term frequency reaches. Signatures of the same width form a *band*, which is stored as *slices*: slice ``i``
holds bit ``i`` of every document. ANDing a key's slices gives a bitmap of the documents that may contain it. The
bitmap can have false positives but no false negatives, so the term frequencies derived from it are upper bounds.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tabscore.llm.texts import ODD_MULTIPLIER, concat_ranges, mix64

# Term frequency thresholds 1, 2, 3, 4, 6, 8, 12, ..., extending past the maximum number of terms in a text.
LEVELS = np.unique([factor << power for factor in (1, 3) for power in range(32)])

_MIN_SLICES = 64
_TERMS_PER_BATCH = 4096


class Postings(NamedTuple):
    """Postings as parallel arrays: term ``terms[i]`` occurs ``counts[i]`` times in document ``documents[i]``."""

    terms: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def counted(cls, terms: np.ndarray, documents: np.ndarray) -> Self:
        """Build postings by counting individual (term, document) occurrences."""
        packed_pairs, counts = np.unique(
            terms.astype(np.int64) << 32 | documents, return_counts=True
        )
        return cls(packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts)

    @classmethod
    def joined(cls, parts: Sequence[Self]) -> Self:
        return (
            cls(*map(np.concatenate, zip(*parts)))
            if parts
            else cls(*np.empty((3, 0), np.int64))
        )


class Signatures(NamedTuple):
    """Bloom filter settings: a signature has at least ``bits_per_key`` bits per key, and each key sets ``hashes`` bits.

    These settings affect how many documents must be rescored, but never the search results.
    """

    bits_per_key: int = 10
    hashes: int = 6

    def bands(self, postings: Postings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the documents and bit slices of each band, given postings whose terms are 64-bit fingerprints.

        Widths are powers of two that scale with the number of keys, so long documents do not saturate their signatures.
        """
        num_levels = np.searchsorted(LEVELS, postings.counts, "right")
        keys = _hash_keys(
            np.repeat(postings.terms, num_levels),
            concat_ranges(np.zeros_like(num_levels), num_levels),
        )
        key_docs = np.repeat(postings.documents, num_levels)
        key_counts = np.bincount(key_docs)
        log_widths = np.ceil(
            np.log2(np.maximum(key_counts * self.bits_per_key, _MIN_SLICES))
        ).astype(np.int8)
        key_log_widths = log_widths[key_docs]
        for log_width in np.unique(log_widths[key_counts > 0]).tolist():
            doc_mask = (log_widths == log_width) & (key_counts > 0)
            key_mask = key_log_widths == log_width
            band_docs = np.flatnonzero(doc_mask)
            columns = (np.cumsum(doc_mask) - 1)[key_docs[key_mask]]
            bits = np.zeros(len(band_docs) << log_width, bool)
            for rows in self._slices_of(keys[key_mask], 1 << log_width):
                bits[rows * len(band_docs) + columns] = True
            yield band_docs, np.packbits(bits.reshape(-1, len(band_docs)), axis=1)

    def highest_counts(self, slices: np.ndarray, fingerprints: np.ndarray) -> Postings:
        """Return a band's candidate postings with term frequency upper bounds. Terms index into ``fingerprints``."""
        parts = []
        for batch_start in range(0, len(fingerprints), _TERMS_PER_BATCH):
            terms = np.arange(
                batch_start, min(batch_start + _TERMS_PER_BATCH, len(fingerprints))
            )
            hits = self._bitmaps(slices, _hash_keys(fingerprints[terms], 0))
            for level in range(1, len(LEVELS)):
                if not (has_hits := hits.any(axis=1)).any():
                    break
                terms, hits = terms[has_hits], hits[has_hits]
                next_hits = hits & self._bitmaps(
                    slices, _hash_keys(fingerprints[terms], level)
                )
                rows, documents = _find_set_bits(
                    hits if level == len(LEVELS) - 1 else hits ^ next_hits
                )
                parts.append(
                    Postings(
                        terms[rows], documents, np.full(len(rows), LEVELS[level] - 1)
                    )
                )
                hits = next_hits
        return Postings.joined(parts)

    def _bitmaps(self, slices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.bitwise_and.reduce(
            [slices.take(rows, axis=0) for rows in self._slices_of(keys, len(slices))]
        )

    def _slices_of(self, keys: np.ndarray, width: int) -> Iterator[np.ndarray]:
        for _ in range(self.hashes):
            keys = keys * ODD_MULTIPLIER
            yield (keys >> np.uint64(65 - width.bit_length())).view(np.int64)


def _hash_keys(fingerprints: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return mix64(fingerprints + np.asarray(levels).astype(np.uint64))


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and position of every set bit. The bitmaps are sparse, so only nonzero bytes are unpacked."""
    rows, byte_indices = np.nonzero(bitmaps)
    bit_indices = np.flatnonzero(np.unpackbits(bitmaps[rows, byte_indices]).view(bool))
    return rows[bit_indices >> 3], 8 * byte_indices[bit_indices >> 3] + (
        bit_indices & 7
    )
