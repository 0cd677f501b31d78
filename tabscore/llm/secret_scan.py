"""Detect and redact credentials using regex rules and a compression-based novelty score.

Keys are random, so their context does not help compress them, whereas names, paths and placeholders consist of
substrings already present in the surrounding text or in an identifier dictionary. Each token in a sensitive context is
therefore compressed after its surrounding text, using a Zstandard compressor primed with that dictionary. It is
reported if it adds nearly as many bytes as a random string over the same alphabet would. Texts are scanned within
their partitions; only identifier counts are shuffled.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

from tabscore.llm.documents import doc_id, text_or_empty, with_text
from tabscore.llm.spans import redact_spans

# Regex rules in order of precedence, as (pattern, capture group to length-check, minimum length).
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL = "novel"

# Words commonly used in identifiers and placeholders in configuration files and source code.
COMMON_IDENTIFIERS = tuple("""
    access account address admin application argument authentication authorization backend bucket cache callback
    certificate change client cluster config configuration connection content context controller create credentials
    current data database default delete development directory dummy encryption endpoint environment error example
    expiration factory file format function generate handler header here identifier insert instance internal length
    local location login manager message method middleware module name number object options parameter password path
    placeholder private production project properties provider public refresh replace repository request required
    resource response sample secret security server service session settings signature storage string system test
    timeout token type update user username validate value variable version your
    """.split())

_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Credential keywords, the userinfo part of a URL, and the prefixes of well-known key formats.
_SENSITIVE = r"(?i:auth|bearer|cookie|credential|key|passw|pwd|secret|session|sign|token)|://[^\s/:]+:"
_KEY_PREFIX = r"eyJ|gh[opsu]_|sk[-_]|xox[abp]-"
# Assigned values and URL passwords directly follow a credential marker, so shorter matches are allowed.
_ASSIGNED = (
    r"""(?i:(?:auth|authorization|cookie|credentials?|key|passw(?:or)?d|pwd|secret|session|signature|token)"""
    r"""["']? *(?:=>|[:=])\s*|(?:bearer|authorization: basic|passw(?:or)?d(?: is)?|--token|--secret|-key) +)"""
    r"""["']?([A-Za-z0-9+/_-]{8,}={0,2})"""
)
_URL_PASSWORD = r"://[^\s/:@]*:([^\s/@<>{}]{8,})@"
# Quoted passwords may contain punctuation that would end a match of the other patterns.
_QUOTED = r"""(?i:passw(?:or)?d|pwd|secret|token|api_?key)["']? *(?:=>|[:=]) *["']([^\s"'<>{}]{8,})["']"""
_DIRECT_VALUES = (_URL_PASSWORD, _QUOTED, _ASSIGNED)
_PLAIN_WORDS = r"[A-Z]?[a-z/_-]+|[A-Z_]+"
_CAMEL_CASE = r"_*+[a-z]*+(?:[A-Z]++[a-z]{2,}+)++"
# Short names and dates are too short to compress, so they are recognized by pattern instead.
_SHORT_NAME = r"(?=.{,19}$)(?:(?:[A-Z]?[a-z]{3,}+[/_-]?)++[0-9]?|[0-9]+(?:[/-][0-9]+)+)"
# Patterns for a keyword whose value starts on a later line, and for a line containing at most one value.
_BLOCK_START = re.compile(
    rf"""(?:{_SENSITIVE}).{{,48}}(?:[:=][ \t|>+\[({{"'\\-]*+|-----)\r?$""", re.MULTILINE
)
_BARE_VALUE = re.compile(
    r"""\s*+(?:(?:[*-]|[0-9]+[.)]) +)?["'`]*+[A-Za-z0-9+/_.=-]*+(?:\\n)?[\s"'`,;+\\]*+"""
)
_NEXT_LINE = re.compile(r"[ \t\r\\]*+\n(([ \t]*).*)")
_DOTTED_REST = re.compile(r"(?:\.+[A-Za-z0-9+/_=-]+)*+")
_PRIVATE_KEY = (
    r"(?s)-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----((?:(?!-----).)*+)-----END"
)
_BODY_LINE = re.compile(
    r"(?:\\[nr]|\s)([A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=(?:\\[nr]|\s)*+$))"
)
# Key alphabets and their sizes, smallest first. Anything else is treated as base64.
_ALPHABETS = {
    "[0-9]+": 10,
    "[0-9a-f]+|[0-9A-F]+": 16,
    "[a-z2-7]+|[A-Z2-7]+": 32,
    "[a-z0-9]+|[A-Z0-9]+": 36,
    "[A-Za-z0-9]+": 62,
}
_GROUPED = r"[0-9A-Fa-f-]+|[A-Za-z0-9]{4}(?:-[A-Za-z0-9]{4})++|[A-Za-z0-9]{5}(?:-[A-Za-z0-9]{5})++"
_UNBROKEN = re.compile("[A-Za-z0-9]{20,}|[0-9A-Fa-f][0-9A-Fa-f-]{35,}")
# Fixed overhead of a compressed block: the block header plus the literals and sequences section headers.
_BLOCK_HEADER_BYTES = 3 + 1 + 1
_FILLER_SHARE = 0.75
_KEYWORD_WINDOW_CHARS = 48
_CONTEXT_CHARS = 1000
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that flags a base64 token as novel if it adds at least ``min_novelty`` compressed bytes per character.

    Random base64 has an entropy of 0.75 bytes per character. The threshold scales proportionally for smaller alphabets.
    """

    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    min_novelty: float = 0.7

    def spans(self, text: Column) -> Column:
        """Return the spans of full ``RULES`` matches and of novel tokens outside them, ordered by start, then kind."""

        def scan_batch(texts: pa.Array) -> pa.Array:
            spans_by_row = [[]] * len(texts)
            compressor = self.compressor()
            for row in np.flatnonzero(_prefilter_mask(texts)):
                spans_by_row[row] = self._scan(texts[row].as_py(), compressor)
            return pa.array(spans_by_row, _SPANS_TYPE)

        udf = arrow_udf(scan_batch, "array<struct<kind: string, start: int, end: int>>")
        return udf(make_valid_utf8(text.cast("string")))

    def compressor(self) -> zstandard.ZstdCompressor:
        """Build a compressor whose dictionary has each identifier in its original, capitalized and uppercase form."""
        variants = "_".join(
            case(name)
            for case in (str, str.capitalize, str.upper)
            for name in self.identifiers
        )
        dictionary = zstandard.ZstdCompressionDict(
            variants.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        return zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def _scan(
        self, text: str, compressor: zstandard.ZstdCompressor
    ) -> list[tuple[str, int, int]]:
        spans = list(_find_rule_matches(text))
        is_reported = np.zeros(len(text), bool)
        for _, start, end in spans:
            is_reported[start:end] = True
        for group in _find_candidate_groups(text):
            unreported = [
                (start, end) for start, end in group if not is_reported[start:end].all()
            ]
            if any(
                compute_novelty(text, start, end, compressor) >= self.min_novelty
                for start, end in unreported
            ):
                for start, end in unreported:
                    spans.append((NOVEL, start, end))
                    is_reported[start:end] = True
        return sorted(spans, key=lambda span: span[1])


def fit_scanner(
    docs: DataFrame,
    dictionary_size: int | None = 2000,
    min_documents: int = 3,
    longest_name: int | None = 64,
) -> SecretScanner:
    """Fit a scanner whose dictionary includes the corpus's most frequent ``snake_case`` and ``camelCase`` identifiers.

    Only identifiers made of plain words qualify, so a frequently leaked key cannot enter the dictionary. Frequency
    ties are broken alphabetically.

    The dictionary is sent to every task, so it is capped at ``dictionary_size`` names of up to ``longest_name``
    characters. An unusual name that is left out may be reported if it follows a credential keyword. Pass ``None`` to
    disable either limit.
    """
    name_pattern = r"(?<![\w+/-])[a-z]{2,}+(?:[_A-Z][a-z]{2,}+)++(?![\w+/-])"
    texts = docs.select(text_or_empty()).filter(col("text").rlike("[_A-Z](?<=[a-z].)"))
    names = texts.select(
        explode(array_distinct(regexp_extract_all("text", lit(name_pattern), 0))).alias(
            "name"
        )
    )
    eligible = (
        names if longest_name is None else names.filter(length("name") <= longest_name)
    )
    ranked = (
        eligible.groupBy("name")
        .count()
        .filter(col("count") >= min_documents)
        .orderBy(desc("count"), "name")
    )
    top_rows = (
        ranked.toLocalIterator()
        if dictionary_size is None
        else ranked.take(dictionary_size)
    )
    return SecretScanner((*(row.name for row in top_rows), *COMMON_IDENTIFIERS))


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return the secret ``spans`` of each row as code point offsets.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and rows without an id
    each get their own result. Extra columns are ignored regardless of name, and empty input gives empty output.
    """
    return docs.select(doc_id(), scanner.spans(col("text")).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Return all rows with the spans from ``find_secrets`` redacted. Other texts, including nulls, are unchanged."""
    scanned = docs.select(
        struct("*").alias("document"), scanner.spans(col("text")).alias("spans")
    )
    return with_text(
        scanned, redact_spans(col("document.text"), col("spans"), placeholder)
    )


def compute_novelty(
    text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
) -> float:
    """Return the compressed bytes that a token adds to its context, per base64-equivalent character.

    Long parts of the token are also scored separately, because a prefix shared with other keys compresses away.
    Placeholders dominated by one character score zero, even though encoding them may take as many bytes as a short key.
    """
    if max(Counter(text[start:end]).values()) > _FILLER_SHARE * (end - start):
        return 0.0
    parts = {
        (start, end),
        *(part.span() for part in _UNBROKEN.finditer(text, start, end)),
    }
    return max(
        _marginal_compressed_size(text, *part, compressor)
        / _base64_length(text[slice(*part)])
        for part in parts
    )


def _marginal_compressed_size(
    text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
) -> int:
    """Return the size of a token when compressed as a separate block after its context.

    Sharing a block would also change how the context is encoded. Other occurrences of the token are removed from the
    context; otherwise a key that appears twice would compress against itself.
    """
    token = text[start:end].encode()
    context = (
        text[max(start - _CONTEXT_CHARS, 0) : end + _CONTEXT_CHARS]
        .encode()
        .replace(token, b"")
        or b" "
    )
    stream = compressor.compressobj(len(context) + len(token))
    stream.compress(context)
    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return len(stream.compress(token) + stream.flush()) - _BLOCK_HEADER_BYTES


def _base64_length(token: str) -> float:
    """Return the entropy of a random token of this format in base64 characters, ignoring padding and group separators."""
    symbols = (
        token.replace("-", "") if re.fullmatch(_GROUPED, token) else token.rstrip("=")
    )
    alphabet_size = next(
        (
            size
            for alphabet, size in _ALPHABETS.items()
            if re.fullmatch(alphabet, symbols)
        ),
        64,
    )
    return len(symbols or token) * math.log(alphabet_size, 64)


def _prefilter_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts that match any rule or candidate pattern. Arrow scans a batch much faster than ``re``."""
    combined_pattern = "|".join(
        [_CANDIDATE, *_DIRECT_VALUES, *(pattern for pattern, _, _ in RULES.values())]
    )
    return (
        pc.match_substring_regex(texts, combined_pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _find_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in RULES.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            (kind, *match.span())
            for match in matches
            if len(match[group]) >= min_length
        )


def _find_candidate_groups(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield groups of spans to report together if any is novel: a private key's lines, or a single non-word token."""
    for key_match in re.finditer(_PRIVATE_KEY, text):
        yield [line.span(1) for line in _BODY_LINE.finditer(text, *key_match.span(1))]
    value_matches = (
        match
        for pattern in _DIRECT_VALUES
        for match in re.finditer(pattern, text, re.ASCII)
    )
    value_spans = [
        match.span(1)
        for match in value_matches
        if not re.fullmatch(_SHORT_NAME, match[1])
    ]
    for start, end in dict.fromkeys([*value_spans, *_find_sensitive_tokens(text)]):
        if not re.fullmatch(_PLAIN_WORDS, text[start:end]):
            yield [(start, end)]


def _find_sensitive_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of long tokens that follow a credential keyword on its line or in its block, or have a key prefix.

    Continuations of such a token, after a dot or on the following lines, are also treated as sensitive.
    """
    block_starts = [match.end() for match in _BLOCK_START.finditer(text)][::-1]
    block_end = 0
    for token in re.finditer(_CANDIDATE, text):
        start, end = token.span()
        while block_starts and block_starts[-1] <= start:
            if (block_start := block_starts.pop()) > block_end:
                block_end = _find_block_end(text, block_start)
        line_prefix = text[max(start - _KEYWORD_WINDOW_CHARS, 0) : start].rpartition(
            "\n"
        )[2]
        # Exclude camelCase names: source code blocks start like config blocks and are full of long identifiers.
        is_block_value = start < block_end and not re.fullmatch(_CAMEL_CASE, token[0])
        if (
            is_block_value
            or re.search(_SENSITIVE, line_prefix)
            or re.match(_KEY_PREFIX, token[0])
        ):
            # The "n" of an escaped newline is not part of the token.
            yield start + (text[start - 1 : start + 1] == "\\n"), end
            if end > block_end:
                block_end = _find_block_end(text, _DOTTED_REST.match(text, end).end())


def _find_block_end(text: str, end: int) -> int:
    """If ``end`` is at a line end, advance it past following lines that are indented further or contain only a value."""
    if not _NEXT_LINE.match(text, end):
        return end
    first_line = text[text.rfind("\n", 0, end) + 1 : end]
    indent = len(first_line) - len(first_line.lstrip(" \t"))
    while (line := _NEXT_LINE.match(text, end)) and (
        len(line[2]) > indent or _BARE_VALUE.fullmatch(line[1])
    ):
        end = line.end()
    return end
