"""All keys and passwords in this file are synthetic test data."""

import random
import string
import uuid

from tabscore.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    fit_scanner,
    redact_secrets,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    DOCS_SCHEMA,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def random_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def scan_spans(
    table, texts: list[str], scanner: SecretScanner = SecretScanner()
) -> list[list[tuple]]:
    rows = (
        find_secrets(table(DOCS_SCHEMA, list(enumerate(texts))), scanner)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


def scan_matched_texts(table, texts: list[str]) -> list[list[str]]:
    return [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan_spans(table, texts))
    ]


def test_static_rules_return_expected_spans(table):
    cases = {
        '😀 PassWord\' : "abc.12"': [("assign", 2, 21)],
        "token=abcde apikey=abcdef": [("assign", 12, 25)],
        "secret=token: abcdefgh": [],
        "ſecret=abcdefgh": [],
        "AKIA" + "A" * 15 + " AKIA" + "A" * 16: [("access", 20, 40)],
        "0" * 23 + " g" + "ab" * 12 + "g": [("hex", 25, 49)],
        "token=" + "1f" * 12: [("assign", 0, 30), ("hex", 6, 30)],
    }
    assert scan_spans(table, list(cases)) == list(cases.values())


def test_random_keys_in_sensitive_context_are_flagged_as_novel(table):
    prefixes = [
        "Authorization: Bearer ",
        "signing_key => ",
        "postgres://admin:",
        "see ghp_",
    ]
    texts = [
        f"{random_text(seed, 3 * seed)}\n{prefixes[seed % 4]}{random_key(seed, 20 + seed)} end"
        for seed in range(60)
    ]
    for text, spans in zip(texts, scan_spans(table, texts)):
        assert [(kind, end) for kind, _, end in spans] == [("novel", len(text) - 4)]


def test_detects_small_alphabet_keys_among_many_with_same_format(table):
    rng = random.Random(0)
    lower_alnum = string.ascii_lowercase + string.digits
    alphabets = ["0123456789ABCDEF", string.ascii_uppercase + "234567", lower_alnum]
    keys_by_format = [
        ["7" + "".join(rng.choices(alphabet, k=31)) for _ in range(200)]
        for alphabet in alphabets
    ]
    keys_by_format += [
        [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(200)]
    ]
    keys_by_format += [[f"sk_live_{key}" for key in keys_by_format[0]]]
    key_batches = [
        keys[start : start + size]
        for keys in keys_by_format
        for size in (4, 200)
        for start in range(0, 200, size)
    ]
    texts = [
        "\n".join(f"Authorization: Bearer {key}" for key in keys)
        for keys in key_batches
    ]
    assert scan_matched_texts(table, texts) == key_batches
    assert scan_matched_texts(
        table, ["key 00000000-0000-0000-0000-000000000001", "key " + "DEADBEEF01" * 4]
    ) == [[], []]


def test_sensitive_context_extends_across_multiline_blocks_and_jwt_segments(table):
    first, second, third = (random_key(seed, 64) for seed in range(3))
    pem_body = [first, "A" * 60 + "b3Bl", second, "Zg=="]
    jwt_segments = ["eyJ" + first, second, third]
    private_key = [
        "-----BEGIN PRIVATE KEY-----",
        *pem_body,
        "-----END PRIVATE KEY-----",
    ]
    cases = {
        "\n".join(private_key): pem_body,
        "\\n".join(private_key): pem_body,
        f"-----BEGIN RSA PRIVATE KEY-----\r\n{first}\r\n{second}": [first, second],
        f"secret:\n{first}\nthe build is called {second}": [first],
        f"keys:\n  eu: {first}\n  us: {second}\nbuild: {third}": [first, second],
        f"signature {first}\n{second}": [first, second],
        f"see {'.'.join(jwt_segments)} for more": jwt_segments,
    }
    assert scan_matched_texts(table, list(cases)) == list(cases.values())


def test_short_values_are_flagged_directly_after_sensitive_prefix(table):
    key = random_key(1, 16)
    cases = {
        f"postgres://admin:{key}@db.example.org": [key],
        "redis://:x7%21Qp!zR4@cache": ["x7%21Qp!zR4"],
        f"Bearer {key[:12]}": [key[:12]],
        f"secret:\n  {key}": [key],
        f"the key to build {key}": [],
        "key: firstName, session = 2024-01-15, postgres://admin:${DB_PASS}@db, ftp://user:password@host": [],
    }
    assert scan_matched_texts(table, list(cases)) == list(cases.values())


def test_repeated_key_is_flagged_at_every_occurrence(table):
    assert scan_spans(table, [f"key {random_key(1)}\nkey {random_key(1)}"]) == [
        [("novel", 4, 36), ("novel", 41, 73)]
    ]


def test_ignores_identifiers_placeholders_and_keys_without_context(table):
    texts = [
        "auth = DefaultCredentialsProviderFactory()",
        "Bearer Your_Access_Token_Placeholder_1",
        "key XXXXXXXXXXXX0000000000000000",
        "def quuxWobble(zorbFrazzle): pass\nsign(quuxWobblezorbFrazzle2)",
        f"the build is called {random_key(1)}",
        f"my key is lost\n{random_key(2)}",
    ]
    assert scan_spans(table, texts) == [[]] * len(texts)


def test_compression_dictionary_includes_corpus_identifiers_but_not_leaked_keys(table):
    identifier = "vexyQuzwopJinthBlurgak"
    key = random_key(1)
    scanner = fit_scanner(
        table(
            DOCS_SCHEMA,
            [(doc_id, f"call {identifier} with {key}") for doc_id in range(5)],
        )
    )
    assert scan_spans(table, [f"key {identifier}"]) == [[("novel", 4, 26)]]
    assert scan_spans(table, [f"key {identifier}", f"key {key}"], scanner) == [
        [],
        [("novel", 4, 36)],
    ]


def test_dictionary_limits_can_be_disabled(table):
    identifiers = ["blurgakJinth", "vexyQuzwop", "zorb" + "Frazzle" * 10]
    docs_df = table(
        DOCS_SCHEMA, [(doc_id, " ".join(identifiers)) for doc_id in range(3)]
    )
    limits = [
        {"dictionary_size": 1},
        {"dictionary_size": None},
        {"dictionary_size": None, "longest_name": None},
    ]
    learned_identifiers = [
        set(fit_scanner(docs_df, **kwargs).identifiers) & set(identifiers)
        for kwargs in limits
    ]
    assert learned_identifiers == [
        set(identifiers[:1]),
        set(identifiers[:2]),
        set(identifiers),
    ]


def test_quoted_password_span_extends_to_closing_quote(table):
    cases = {
        'password: "Tr0ub4dor&3xQ!9z"': ['password: "Tr0ub4dor', "Tr0ub4dor&3xQ!9z"],
        "pwd = 'x7!Qp#zR4$'": ["x7!Qp#zR4$"],
        'password: "${DB_PASSWORD}", secret = "************"': [],
    }
    assert scan_matched_texts(table, list(cases)) == list(cases.values())


def test_handles_edge_cases_very_long_texts_and_empty_input(table):
    docs_df = table(
        DOCS_SCHEMA, [*edge_case_rows(), (1, "z" * 2_000_000 + " passwd=abcdef")]
    )
    expected = [(doc_id, []) for doc_id, _ in edge_case_rows()] + [
        (1, [("assign", 2_000_001, 2_000_014)])
    ]
    assert_rows(find_secrets(docs_df, fit_scanner(docs_df)), expected)
    assert (
        find_secrets(
            table(DOCS_SCHEMA, []), fit_scanner(table(DOCS_SCHEMA, []))
        ).collect()
        == []
    )


def test_redaction_replaces_only_secrets(table):
    rows = [
        (1, f"é token={'1f' * 12} and bearer {random_key(1)}.", 0),
        (2, "clean", 5),
        (3, None, None),
    ]
    docs_df = with_conflicting_columns(
        table(f"{DOCS_SCHEMA}, n_chars long", rows), "spans"
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [(1, "é [SECRET] and bearer [SECRET].", 31), *rows[1:]],
    )
