"""Batch tokenisation with word-level caching, so that frequent words are tokenised only once.

In common tokenizers, no token spans the boundary between a visible ASCII character and a following space, and the two
sides are encoded independently. Splitting a text into *words* only at those boundaries therefore gives the same ids.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabscore.llm.texts import Texts, lengths_to_offsets, to_list_array, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 120
_ID_BYTES = 4
_TABLE_BYTES = 10 << 20
_RUN_WORDS = 32


class Tokens(NamedTuple):
    """Token id sequences in a contiguous buffer; sequence ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpacked(cls, packed: Texts) -> Self:
        return cls(packed.data.view(np.int32), packed.bounds // _ID_BYTES)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def packed(self) -> Texts:
        """Return each sequence as a single byte string."""
        return Texts(self.ids.view(np.uint8), self.bounds * _ID_BYTES)

    def arrow(self) -> pa.ListArray:
        return to_list_array(self.bounds, self.ids)

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(
            self.ids[concat_ranges(self.bounds[rows], self.counts[rows])],
            lengths_to_offsets(self.counts[rows]),
        )

    def emptied(self, keep_mask: np.ndarray) -> Self:
        """Return the same rows, with empty sequences wherever ``keep_mask`` is false."""
        return type(self)(
            self.ids[np.repeat(keep_mask, self.counts)],
            lengths_to_offsets(self.counts * keep_mask),
        )

    def spelled(self, token_bytes: pa.Array) -> Texts:
        """Decode each sequence to bytes using ``token_bytes``, which is indexed by token id."""
        tokens = Texts.of(token_bytes.take(self.ids))
        return tokens._replace(bounds=tokens.bounds[self.bounds])


class WordCache:
    """A per-task word cache for tokenising whole texts. ``tokenize`` only receives cache misses.

    Words are cached until ``capacity`` bytes are used. Frequent words appear early, so there is no eviction.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = _CACHE_BYTES,
    ):
        self._tokenize = tokenize
        self._room = capacity
        self._known = {}

    def encode(self, texts: Texts) -> Tokens:
        return _tokenize_by_word(
            texts,
            lambda words: pa.array(self._look_up(np.asarray(words)), pa.large_binary()),
        )

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(results) if ids is None]
        for i, ids in zip(
            misses, self._tokenize([words[i].decode(errors="replace") for i in misses])
        ):
            results[i] = packed = array("i", ids).tobytes()
            if self._room > 0:
                self._known[words[i]] = packed
                self._room -= _ENTRY_BYTES + len(words[i]) + len(packed)
        return results


class WordTable:
    """A variant of ``WordCache`` for space-prefixed texts and tokenizers with high per-call overhead.

    Uncached words are tokenised in concatenated chunks, and ``token_bytes`` is used to recover the word boundaries.
    The cache is held in two Arrow arrays totalling at most ``capacity`` bytes, avoiding a Python object per word.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable[Sequence[int]]],
        token_bytes: pa.Array,
        capacity: int = _TABLE_BYTES,
    ):
        self._tokenize = tokenize
        self._spellings = token_bytes
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Texts) -> Tokens:
        return _tokenize_by_word(texts, self._look_up)

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._in_runs(Texts.of(misses))])
        if self._words.nbytes + misses.nbytes + ids.nbytes <= self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(indices)

    def _in_runs(self, words: Texts) -> pa.Array:
        """Tokenise words in chunks joined only at safe boundaries. Retry word by word if a chunk doesn't round-trip."""
        forced_splits = 1 + np.flatnonzero(
            ~_is_visible_ascii(words.data[words.bounds[1:] - 1])
        )
        split_points = np.union1d(
            forced_splits, [*range(0, words.size, _RUN_WORDS), words.size]
        )
        chunks = words._replace(bounds=words.bounds[split_points]).arrow()
        tokens = self._tokenized(chunks)
        is_lossless = np.asarray(
            pc.equal(tokens.spelled(self._spellings).arrow(), chunks)
        )
        ids = tokens.emptied(is_lossless).ids
        is_encoded = np.repeat(is_lossless, np.diff(split_points))
        offsets = lengths_to_offsets(Texts.of(self._spellings).lengths[ids])
        word_tokens = Tokens(
            ids,
            np.searchsorted(offsets, lengths_to_offsets(words.lengths * is_encoded)),
        )
        fallback_tokens = self._tokenized(words.arrow().filter(~is_encoded))
        return pc.replace_with_mask(
            word_tokens.packed().arrow(), ~is_encoded, fallback_tokens.packed().arrow()
        )

    def _tokenized(self, texts: pa.Array) -> Tokens:
        encoded = list(
            self._tokenize(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
        )
        return Tokens(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))),
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver and its contents are serialised with the tasks.
    """
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def _tokenize_by_word(
    texts: Texts, lookup_ids: Callable[[pa.Array], pa.Array]
) -> Tokens:
    """Tokenise the texts word by word, using ``lookup_ids`` to map distinct words to packed token ids."""
    words = texts._replace(bounds=_word_bounds(texts))
    encoded = words.arrow().dictionary_encode()
    tokens = Tokens.unpacked(
        Texts.of(lookup_ids(encoded.dictionary).take(encoded.indices))
    )
    return tokens._replace(
        bounds=tokens.bounds[np.searchsorted(words.bounds, texts.bounds)]
    )


def _is_visible_ascii(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values > ord(" ")) & (byte_values <= ord("~"))


def _word_bounds(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces that follow visible ASCII and do not end a text."""
    previous_bytes = texts.data[:-1]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (texts.data[1:] == ord(" ")) & _is_visible_ascii(previous_bytes)
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
