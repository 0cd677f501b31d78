"""Byte-level BPE: encoding texts as token ids and decoding them again, on SentencePiece's merge loop.

A rank file lists tokens as bytes. Encoding keeps merging the two neighbours whose joined bytes have the lowest rank,
the leftmost first. SentencePiece does the same to characters, by the highest score. So every byte is mapped to a
character of its own, every token becomes a piece that scores minus its rank, and that model is written directly in
SentencePiece's file format with normalisation switched off. Nothing is trained, and nothing is shuffled.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tabscore.llm.documents import doc_id, text_or_empty
from tabscore.llm.texts import Texts, lengths_to_offsets, segment_sums
from tabscore.llm.tokens import Tokens, WordCache

# Contractions, letters, digits, other signs and white space: the pre-tokens of the common 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b stands in a piece as the letter U+0100 + b. None of these means anything to SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_BYTE_OF = {ord(letter): byte for byte, letter in enumerate(_ALPHABET)}
# Scores are single-precision numbers, which tell only so many ranks apart.
_MAX_RANKS = 1 << 24
# The values of SentencePiece's enumerations for the kind of a piece and of a model.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_CONTROL_PIECE = 3
_BPE_MODEL = 2
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """A serialised SentencePiece ``model`` whose ids are the ranks, and the ``pattern`` whose matches it encodes.

    No match of the pattern may run from a visible ASCII character into a space. What counts as a letter or a digit
    follows the Unicode version of the ``regex`` package.
    """

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a rank file, in which each line has a token in base64 and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Every single byte needs a rank. Ranks that no token has, or only the empty one, are never produced."""
        tokens = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if len(tokens) < len(ranks) or min(tokens) < 0 or max(tokens) >= _MAX_RANKS:
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {_MAX_RANKS - 1}"
            )
        pieces = [
            (
                (_bytes_to_piece(tokens[rank]), _NORMAL_PIECE)
                if tokens.get(rank)
                else (f"<free {rank}>", _CONTROL_PIECE)
            )
            for rank in range(max(tokens) + 1)
        ]
        return cls(_serialise_model([*pieces, ("<unk>", _UNKNOWN_PIECE)]), pattern)

    def encoder(self) -> WordCache:
        """What one task encodes with."""
        merger = SentencePieceProcessor(model_proto=self.model)
        split = regex.compile(self.pattern).findall
        whole = {piece: [rank] for rank, piece in enumerate(_get_pieces(merger))}

        def tokenize(words: list[str]) -> Iterator[list[int]]:
            matches = [split(word) for word in words]
            mapped = [
                _bytes_to_piece(match.encode()) for own in matches for match in own
            ]
            # A pre-token that is a token stays whole, even if no chain of merges leads to it.
            encoded = map(whole.get, mapped, merger.encode(mapped, num_threads=1))
            return (
                [rank for ranks in islice(encoded, len(own)) for rank in ranks]
                for own in matches
            )

        return WordCache(tokenize)

    def spellings(self) -> pa.Array:
        """The bytes of every id, by the inverse mapping of its piece. They are null for ids that are no tokens."""
        pieces = _get_pieces(SentencePieceProcessor(model_proto=self.model))
        unmapped = [
            None if piece[0] == "<" else piece.translate(_BYTE_OF).encode("latin-1")
            for piece in pieces
        ]
        return pa.array(unmapped, pa.large_binary())


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """The token ``ids`` of every row. The strings of special tokens are plain text.

    A null or empty text has no ids, and texts of any length are encoded whole. Of merges with equal rank the leftmost
    comes first. Repeated rows and rows without an id each get their own result, further columns are ignored whatever
    their names, and no rows give no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or codec.encoder()
            for rows, texts in Texts.of(batch["text"]).blocks(_BLOCK_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": encoder.encode(texts).arrow(),
                    }
                )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode(ids: Column, codec: BytePairCodec) -> Column:
    """The bytes that a list of ids stands for. Those of a part of a text need not be valid UTF-8.

    The result is null if the list is null, or if it holds a null or a number that is no token.
    """

    @arrow_udf("binary")
    def spell(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spellings = None
        for column in columns:
            spellings = spellings or codec.spellings()
            yield from _decode_column(column, spellings)

    return spell(ids.cast("array<int>"))


def _decode_column(column: pa.Array, spellings: pa.Array) -> Iterator[pa.Array]:
    unknown = len(spellings) - 1
    is_free = np.asarray(spellings.is_null())
    given = Tokens(
        column.flatten().fill_null(unknown).to_numpy(),
        lengths_to_offsets(column.value_lengths().fill_null(0)),
    )
    for rows, block in given.packed().blocks(_BLOCK_BYTES):
        ids, bounds = Tokens.unpacked(block)
        ids = np.where((ids < 0) | (ids > unknown), unknown, ids)
        is_readable = pc.and_(
            column[rows].is_valid(), segment_sums(is_free[ids], bounds) == 0
        )
        yield pc.if_else(
            is_readable, Tokens(ids, bounds).spelled(spellings).arrow(), None
        ).cast(pa.binary())


def _bytes_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _get_pieces(model: SentencePieceProcessor) -> list[str]:
    return model.id_to_piece(list(range(model.get_piece_size())))


def _serialise_model(pieces: list[tuple[str, int]]) -> bytes:
    """SentencePiece's ``ModelProto``: the pieces, the kind of model, and a normaliser that changes nothing."""
    listed = [
        _encode_field(1, text) + _encode_field(2, float(-rank)) + _encode_field(3, kind)
        for rank, (text, kind) in enumerate(pieces)
    ]
    trainer = _encode_field(3, _BPE_MODEL) + _encode_field(4, len(pieces))
    # Fields 3 to 5 would add a space in front, drop repeated spaces and escape spaces.
    normaliser = (
        _encode_field(1, "identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return (
        b"".join(_encode_field(1, piece) for piece in listed)
        + _encode_field(2, trainer)
        + _encode_field(3, normaliser)
    )


def _encode_field(number: int, value: int | float | str | bytes) -> bytes:
    """One field in the wire format of protocol buffers."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )
