"""Compare reports on the sample corpus with SQL or brute-force reference implementations."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tabscore import cli
from tabscore.llm import jobs, sql
from tabscore.llm.__main__ import REPORTS
from tabscore.llm.scratch import Scratch
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import (
    test_byte_bpe,
    test_chat,
    test_personal_data,
    test_substring_dedup,
    test_token_alignment,
)
from tests.query_plans import assert_scalable, get_query_plan


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def span_report(doc_id: int, spans: list[tuple], kinds: list[str]) -> tuple:
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(small_data) -> list[tuple]:
    return read_rows(small_data, "documents", "doc_id", "text")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the query plan of each intermediate table a job materializes and assert that it is scalable."""
    plans, original_store = [], Scratch.store

    def store_spy(scratch: Scratch, df):
        assert_scalable(df)
        plans.append(get_query_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    return plans


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_copies, sql.NEAR_DUPLICATE_GROUPS),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (jobs.benchmark_search, sql.BEST_MATCHES),
    ],
    ids=["near_copies", "benchmark_overlap", "benchmark_search"],
)
def test_report_matches_reference_sql(spark, medium_data, stored_plans, job, statement):
    assert_matches_sql(job(spark, medium_data), medium_data, statement)


def test_repeated_passages(spark, small_data, documents, stored_plans):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in test_substring_dedup.reference_substring_dedup(
            documents, 200
        )
    ]
    assert_rows(jobs.repeated_passages(spark, small_data), expected)


def test_token_round_trip(spark, small_data, documents):
    encoding = test_byte_bpe.build_reference_encoding(
        test_byte_bpe.load_ranks("byte_bpe_50k.tiktoken")
    )
    expected = []
    for doc_id, text in documents:
        ids = encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, small_data), expected)


def test_tokenizer_agreement(spark, small_data, documents, stored_plans):
    aligned = [
        (doc_id, *test_token_alignment.reference_alignment(text))
        for doc_id, text in documents
    ]
    expected = [
        (
            doc_id,
            len(a),
            len(b),
            n_groups,
            len(links),
            *support,
            hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, a, b, n_groups, groups, links, _), support in zip(
            aligned, test_token_alignment.support(aligned)
        )
    ]
    assert_rows(jobs.tokenizer_agreement(spark, small_data), expected)


def test_secret_findings(spark, medium_data):
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]{6,}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    expected = []
    for doc_id, text in read_rows(medium_data, "documents", "doc_id", "text"):
        spans = [
            (kind, *match.span())
            for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text)
        ]
        expected.append(
            span_report(doc_id, sorted(spans, key=lambda span: span[1]), list(patterns))
        )
    assert_rows(jobs.secret_findings(spark, medium_data).drop("spans"), expected)


def test_detects_pii_without_python_udfs(spark, small_data, documents, stored_plans):
    kinds = list(test_personal_data.REFERENCE_RULES)
    find_seeds = test_personal_data.seeds_by_brute_force
    result = jobs.personal_data_findings(spark, small_data)
    assert_rows(
        result.drop("spans"),
        [span_report(doc_id, find_seeds(text), kinds) for doc_id, text in documents],
    )
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*stored_plans, get_query_plan(result)])
    )


def test_formats_conversations_without_python_udfs(spark, small_data):
    turns = read_rows(small_data, "conversations", "conv_id", "turn", "role", "text")
    result = jobs.chat_round_trip(spark, small_data)
    assert_rows(result.drop("formatted_chars"), test_chat.reference_digests(turns))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result))


def test_source_mix_approximates_targets_for_small_balanced_sources(
    spark, small_data, documents
):
    plan = jobs.source_mix(spark, small_data).toPandas()
    assert dict(zip(plan.doc_id, plan["size"])) == {
        doc_id: len(text.encode().split()) for doc_id, text in documents
    }
    sources = plan.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.05)
    assert (plan.taken <= 2 * plan["size"]).all()


def test_report_runs_from_cli(spark, small_data, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["repetition_verdicts", small_data], {job.__name__: job for job in REPORTS}
    )
    assert "longest_repeat" in capsys.readouterr().out
