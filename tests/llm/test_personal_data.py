"""All addresses and numbers in this file are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

from tabscore.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def seeds_by_brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_bootstrap(mentions: list[tuple[str, str]]) -> dict[str, float]:
    """Return confidence scores for discovered tokens. Each mention is a prefix of words and a token without letters."""
    ngram_counts = Counter()
    tokens_by_pattern = defaultdict(list)
    patterns_by_token = defaultdict(set)
    for words, token in ((tuple(prefix.split()), token) for prefix, token in mentions):
        ngram_counts.update(
            words[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(words) - size + 1)
        )
        for pattern in {words[-size:] for size in (1, 2, 3)}:
            tokens_by_pattern[pattern].append(token)
            patterns_by_token[token].add(pattern)

    def is_informative(pattern: tuple) -> bool:
        n = ngram_counts[pattern]
        hit_rate = len(tokens_by_pattern[pattern]) / ngram_counts[pattern]
        wilson_lower_bound = (
            hit_rate
            + 9 / (2 * n)
            - 3 * math.sqrt(hit_rate * (1 - hit_rate) / n + 9 / (4 * n * n))
        ) / (1 + 9 / n)
        return wilson_lower_bound >= 0.1 + len(mentions) / sum(
            len(prefix.split()) for prefix, _ in mentions
        )

    seed_scores, discovered_scores, accepted = (
        {token: 1.0 for token in patterns_by_token if seeds_by_brute_force(token)},
        {},
        {},
    )
    while True:
        scores, prev_accepted, accepted = seed_scores | discovered_scores, accepted, {}
        for pattern in filter(is_informative, tokens_by_pattern):
            known_tokens = set(tokens_by_pattern[pattern]) & set(scores)
            confidence = sum(map(scores.get, known_tokens)) / (
                len(set(tokens_by_pattern[pattern])) + 1
            )
            if confidence >= 0.7 and len(known_tokens) >= 3:
                accepted[pattern] = confidence, mean(map(len, known_tokens))
        if len(accepted) <= len(prev_accepted):
            return discovered_scores
        discovered_scores = {}
        for token in patterns_by_token.keys() - seed_scores.keys():
            pattern_stats = [
                accepted[pattern]
                for pattern in patterns_by_token[token] & accepted.keys()
            ]
            votes = [
                confidence
                for confidence, mean_length in pattern_stats
                if 4 * len(token) >= mean_length
            ]
            if 10 * len(votes) >= len(patterns_by_token[token]):
                discovered_scores[token] = 0.95 * max(votes)


def discovered(table, texts: list[str]) -> set[str]:
    rows = find_personal_data(table(DOCS_SCHEMA, list(enumerate(texts)))).collect()
    return {
        texts[row.doc_id][start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "contextual"
    }


def test_seeds_match_reference_regex_rules(table):
    rng = random.Random(0)
    fragments = [
        "a@b.cd",
        "x_y",
        "@",
        ".",
        ".",
        " ",
        " ",
        "-",
        "+",
        "😀",
        "\n",
        "0",
        "7",
        "255",
        "256",
        "10.0.0.1",
        *"()",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "0000000000000000000000001.2.3.4",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(500)
    ] + edge_case_rows()
    result_df = find_personal_data(
        table(DOCS_SCHEMA, rows), BootstrapConfig(min_support=10_000)
    )
    assert_rows(
        result_df, [(doc_id, seeds_by_brute_force(text)) for doc_id, text in rows]
    )


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(table):
    local_numbers = [f"555 01{number:02d}" for number in range(12)]
    texts = [f"Please call me on +1 202 555 {number:04d}." for number in range(100)]
    texts += [f"Please call me on {number}." for number in local_numbers]
    texts += [f"Pager: {number}" for number in [*local_numbers, "PG-77120"]]
    texts += [
        f"Order number {100_000 + number} has shipped" for number in range(20)
    ] + ["Order number 10.0.0.1"]
    assert discovered(table, texts) == {*local_numbers, "PG-77120"}


def test_uses_left_and_right_context_and_flags_every_mention_of_discovered_token(table):
    templates = ["call me on {}", "Phone: {}", "{} is my mobile"]
    seed_texts = [
        template.format(f"+1 202 555 {number:04d}")
        for template in templates
        for number in range(30)
    ]
    cases = {
        "call me on 555 0101, 555 0102": ["555 0101", "555 0102"],
        "😀" * 77 + " Phone 2: 555 0103": ["555 0103"],
        "Hello\n555 0104 is my mobile": ["555 0104"],
        "555 0101\nor else try 555 0101": ["555 0101", "555 0101"],
        "call me on\n555 0105\nis my mobile": [],
        "mobile 555 0106 phone": [],
    }
    texts = [*cases, *seed_texts]
    rows = (
        find_personal_data(table(DOCS_SCHEMA, list(enumerate(texts))))
        .orderBy("doc_id")
        .take(len(cases))
    )
    assert [
        [texts[row.doc_id][start:end] for _, start, end in row.spans] for row in rows
    ] == list(cases.values())


def test_discovered_tokens_match_reference_bootstrap(table):
    rng, mentions = random.Random(1), []
    for prefix, seed_fraction in {
        "call me on": 0.95,
        "fax": 0.8,
        "ticket": 0.5,
        "order": 0.05,
        "the": 0.95,
    }.items():
        for number in (rng.randrange(10_000) for _ in range(120)):
            token = (
                f"+1 202 555 {number:04d}"
                if rng.random() < seed_fraction
                else f"555 {number:04d}"
            )
            mentions.append(
                (f"{random_text(number, 8, 40).replace(' ', ' the ')} {prefix}", token)
            )
    local_numbers = [
        token for prefix, token in mentions if prefix.endswith("on") and token[0] != "+"
    ]
    mentions += [("pager", token) for token in [*local_numbers, "77120"] * 3] + [
        ("fax", "7"),
        ("fax", "4417"),
    ]
    mentions += [("pager", f"+1 202 555 {number:04d}") for number in range(3)]
    expected = reference_bootstrap(mentions)
    assert {"77120", "4417"} <= set(expected) and "7" not in expected
    assert discovered(table, [" ".join(mention) for mention in mentions]) == set(
        expected
    )


def test_seeds_in_random_contexts_produce_no_patterns(table):
    tokens = [
        f"+1 202 555 {number:04d}" if number % 20 else f"ref-{number:06d}"
        for number in range(600)
    ]
    texts = [
        f"{random_text(seed, 3, 12)} {token} {random_text(1000 + seed, 3, 12)}"
        for seed, token in enumerate(tokens)
    ]
    assert discovered(table, texts) == set()


def test_detects_short_identifier_but_ignores_number_seen_in_many_contexts(table):
    texts = [f"call me on +1 202 555 {number:04d}" for number in range(30)] + [
        "call me on x417",
        "call me on 2024",
    ]
    assert discovered(
        table, texts + [f"{random_text(seed, 9)} 2024" for seed in range(30)]
    ) == {"x417"}


def test_duplicates_of_single_seed_produce_no_patterns(table):
    assert (
        discovered(table, ["write to a@example.org"] * 50 + ["write to room B-2041"])
        == set()
    )


def test_handles_very_long_texts_and_tokens(table):
    texts = [
        "a" * 300_000 + " a@b.cd",
        "1 " * 200_000,
        "a@" + "b." * 100_000,
        "to 10.0.0.1, " * 10_000,
    ]
    result_df = find_personal_data(table(DOCS_SCHEMA, list(enumerate(texts))))
    result_df = result_df.selectExpr("doc_id", "size(spans)", "array_max(spans.end)")
    assert_rows(
        result_df,
        [(0, 1, 300_007), (1, 0, None), (2, 1, 200_001), (3, 10_000, 129_998)],
    )


def test_redaction_preserves_rows_and_schema(table):
    rows = [
        (1, "é a@b.cd, 10.0.0.1!"),
        (1, "é a@b.cd, 10.0.0.1!"),
        (1, "version 4.0"),
        (None, "c@d.ef"),
        (2, None),
    ]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, rows), "spans", "seeds")
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*[(1, "é [PII], [PII]!")] * 2, rows[2], (None, "[PII]"), rows[4]],
    )


def test_handles_empty_input(table):
    assert find_personal_data(table(DOCS_SCHEMA, [])).collect() == []
