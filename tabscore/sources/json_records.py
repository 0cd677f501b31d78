"""Stream records, within a single task, from a JSON file that is too large to fit in memory."""

import json
import re
from collections.abc import Iterator
from typing import BinaryIO, TextIO

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_CHARS_AT_ONCE = 1 << 20
# A value that ends or fails to parse this close to the end of the buffer may just be truncated.
_LOOKAHEAD_CHARS = 16


def iter_json_records(stream: TextIO, array_key: str | None) -> Iterator[str]:
    """Yield the raw JSON of each element of the top-level array, or of the array under ``array_key`` if given.

    Raises ``ValueError`` as soon as invalid JSON or an unexpected document structure is encountered.
    """
    reader = _JsonValueReader(stream)
    if array_key is None:
        yield from (reader.value() for _ in reader.items("[", "]"))
    else:
        for _ in reader.items("{", "}"):
            if reader.peek() != '"':
                raise ValueError("a member has no name")
            key = json.loads(reader.value())
            reader.take(":")
            if key == array_key and reader.peek() != "n":
                yield from (reader.value() for _ in reader.items("[", "]"))
            else:
                reader.value()
    if reader.peek():
        raise ValueError("there is text after the document")


def iter_lines_in_range(file: BinaryIO, start: int, size: int) -> Iterator[bytes]:
    """Yield the non-blank lines that start within a byte range, even if they end beyond it."""
    file.seek(max(start - 1, 0))
    offset = start - 1 + len(file.readline()) if start else 0
    while offset < start + size and (line := file.readline()):
        offset += len(line)
        # GeoJSON text sequences prefix each line with the ASCII record separator.
        if record := line.strip(b" \t\r\n\x1e"):
            yield record


class _JsonValueReader:
    """Buffered reader that consumes a document's outer delimiters and delegates values to the standard decoder."""

    def __init__(self, stream: TextIO):
        self._text, self._held, self._at = stream, "", 0
        self._decoder = json.JSONDecoder(
            parse_constant=int, parse_int=len, parse_float=len
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while (pos := _WHITESPACE_PATTERN.match(self._held, self._at).end()) == len(
            self._held
        ) and self._read_on():
            pass
        self._at = pos
        return self._held[pos : pos + 1]

    def take(self, *expected_tokens: str) -> str:
        if (token := self.peek()) not in expected_tokens:
            raise ValueError(f"expected {' or '.join(expected_tokens)}")
        self._at += 1
        return token

    def items(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield once per array or object item, with the reader positioned for the caller to consume it."""
        self.take(open_token)
        token = self.take(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.take(",", close_token)

    def value(self) -> str:
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._held, self._at)[1]
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or error.pos + _LOOKAHEAD_CHARS > len(self._held)
                if not (maybe_truncated and self._read_on()):
                    raise
            else:
                if end + _LOOKAHEAD_CHARS <= len(self._held) or not self._read_on():
                    start, self._at = self._at, end
                    return self._held[start:end]

    def _read_on(self) -> bool:
        if chunk := self._text.read(max(_CHARS_AT_ONCE, len(self._held) - self._at)):
            self._held, self._at = self._held[self._at :] + chunk, 0
        return bool(chunk)
