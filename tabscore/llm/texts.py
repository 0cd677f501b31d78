"""NumPy-backed text batches for vectorised processing without per-word Python loops."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target block size, which bounds memory use per task. Texts larger than this are not split.
BLOCK_BYTES = 1 << 20

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer; string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield ``(row slice, block)`` pairs of about ``block_bytes`` each, without splitting any text."""
        split_points = [
            *np.flatnonzero(run_start_mask(self.bounds[1:] // block_bytes)),
            self.size,
        ]
        for start, end in zip(split_points, split_points[1:]):
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), type(self)(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def lowered(self) -> Self:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        return type(self)(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self._among(byte_set)), self.bounds)
        )

    def words(self, separators: bytes = WHITESPACE) -> "Parts":
        """Split each text into non-empty words on any of the separator bytes."""
        in_word = ~self._among(separators)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        lasts = np.flatnonzero(is_boundary[1:] & in_word)
        data = np.frombuffer(self.data.tobytes().translate(None, separators), np.uint8)
        return Parts(
            type(self)(data, lengths_to_offsets(lasts + 1 - starts)),
            np.searchsorted(starts, self.bounds),
        )

    def lines(self) -> "Parts":
        """Split each text into lines, dropping empty and whitespace-only lines."""
        lines, bounds = self.words(b"\n")
        non_blank = lines.count_bytes(WHITESPACE) < lines.lengths
        return Parts(
            self.of(lines.arrow().filter(non_blank)),
            lengths_to_offsets(non_blank)[bounds],
        )

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the texts, assigning zero-based codes in order of first appearance."""
        return self.arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each offset as a big-endian uint64, which preserves lexicographic order."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, ">u8", padded, strides=(1,))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        chunk_counts = (self.lengths + 7) // 8
        text_indices = np.repeat(np.arange(self.size), chunk_counts)
        chunk_offsets = self.bounds[text_indices] + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (self.bounds[text_indices + 1] - chunk_offsets).astype(
            np.uint64
        )
        values = self.octets()[chunk_offsets] >> (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return segment_sums(
            mix64(mix64(values) + remaining_bytes), lengths_to_offsets(chunk_counts)
        )

    def _among(self, byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(code in byte_set for code in range(256))
            ),
            bool,
        )


class Parts(NamedTuple):
    """Words or lines grouped by text; text ``i`` has the ``spellings`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    spellings: Texts
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each part belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered_per_text(self) -> np.ndarray:
        """Encode each part as an integer unique to its (text, value) pair. Later texts get higher codes."""
        return self.owners * self.spellings.size + self.spellings.numbered()

    def distinct_counts(self) -> np.ndarray:
        return segment_sums(
            run_start_mask(np.sort(self.numbered_per_text())), self.bounds
        )

    def terminated(
        self, symbols: np.ndarray, terminator: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``terminator`` after each text's symbols (one per part) and return the sequence and text offsets."""
        return np.insert(symbols, self.bounds[1:], terminator), self.bounds + np.arange(
            len(self.bounds)
        )


def make_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF. It receives blocks of whole texts and must return one value per text."""

    def process_batch(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in Texts.of(column).blocks(block_bytes)]
        )

    return lambda text: arrow_udf(process_batch, result_type)(text.cast("string"))


def records(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def alone(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of single-element runs, given a mask of run starts."""
    return is_run_start & np.roll(is_run_start, -1)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.insert(np.cumsum(values), 0, 0)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ (values >> 31)) * ODD_MULTIPLIER
    values ^= values >> 29
    values *= ODD_MULTIPLIER
    return values ^ (values >> 32)
