import pytest

import corpus_pipeline
from tests.llm.samples import (
    replace_random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(500, 20)


@pytest.fixture
def corpus_folder(table, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        docs = table(
            DOCUMENTS_SCHEMA,
            [
                (doc_id, text, None, doc_id and "ab"[doc_id % 2], None)
                for doc_id, text in rows
            ],
        )
        with_conflicting_columns(docs, "kept", "spans", "size").write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table("item_id long, text string", [(1, QUESTION)]).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_affects_only_targeted_documents(spark, corpus_folder):
    clean_rows = [(doc_id, random_text(doc_id, 100)) for doc_id in range(1, 21)]
    # The password is a dummy test value.
    dirty_rows = [
        (21, "buy now " * 50),
        (22, clean_rows[0][1]),
        (23, replace_random_words(clean_rows[1][1], 0, 1)),
    ]
    dirty_rows += [
        (24, f"{random_text(24, 80)} {QUESTION}"),
        (25, f"{random_text(25, 80)} password=hunter22"),
    ]
    folder = corpus_folder(clean_rows + dirty_rows)
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(spark, docs, folder)
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [{21}, {22, 23}, {24}, set()]
    expected = {*clean_rows, (25, f"{random_text(25, 80)} [SECRET]")}
    assert {(row.doc_id, row.text) for row in docs.collect()} == expected

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} <= expected
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * 2081, abs=100
    )


def test_stages_process_very_long_text_without_truncation(spark, corpus_folder):
    long_text = random_text(1, 150_000)
    # The password is a dummy test value.
    rows = [
        (1, f"{long_text} password=hunter22"),
        (2, replace_random_words(long_text, 0, 50)),
        (3, f"{random_text(3, 150_000)} {QUESTION}"),
    ]
    mixed_rows = corpus_pipeline.run(spark, corpus_folder(rows)).collect()
    assert {
        (row.doc_id, row.text == f"{long_text} [SECRET]") for row in mixed_rows
    } == {(1, True)}


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_empty_input(spark, corpus_folder, rows):
    folder = corpus_folder(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_counts, mixed_count = [
        len(stage(spark, docs, folder).collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert filtered_counts == ([5, 9, 10, 10] if rows else [0] * 4) and bool(
        mixed_count
    ) == bool(rows)
