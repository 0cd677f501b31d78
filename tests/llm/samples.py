"""Small synthetic corpora for the tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"
DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate random words. With the default vocabulary size, repeated phrases are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        _number_to_word(rng.randrange(vocab_size)) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = _number_to_word(rng.randrange(10**9))
    return " ".join(words)


def edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and non-ASCII text, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Ünï çödé 😀 \x00 ÜNÏ x\n\nÜnï çödé 😀 \x00",
        random_text(901, 70),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (first_id + 5, random_text(902, 60)),
        (None, random_text(903, 60)),
        (None, random_text(904, 60)),
    ]


def edge_case_texts(count: int) -> list[str]:
    """Generate tokenizer edge cases: whitespace runs, contractions, non-Latin scripts and special token literals."""
    pieces = [
        "the",
        "Ünï",
        "'s",
        "'ll",
        "'",
        "42",
        "٣",
        "...",
        "😀",
        "漢字",
        "e\u0301",
        "à",
        "\x00",
        "\x1f",
        "\x7f",
        "~",
    ]
    pieces += [
        *" " * 6,
        *"\n\t\r\x0b\x85\xa0\u2003\ufeff\ufffd",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "aaaaa",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(count)]


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*",
        *[
            f"'extra' as `{name}`"
            for name in (*names, "document", "text_hash", "a.b c")
        ],
    )


def _number_to_word(number: int) -> str:
    return "".join("abcdefghij"[int(digit)] for digit in str(number)) + "x"
