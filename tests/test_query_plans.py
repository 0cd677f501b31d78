import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabscore.plans.contest import audits
from tabscore.plans.contest.jobs import (
    entrant_regression_metrics,
    grade_distribution,
    upsert_latest_predictions,
)
from tabscore.plans.exams.jobs import (
    failed_check_rows,
    grade_exam_checks,
    majority_vote,
)
from tabscore.plans.gradebooks.jobs import gradebook_reconcile
from tabscore.plans.maps.jobs import (
    airport_state_centroids,
    indicator_yearly_series,
    scan_map_features,
)
from tabscore.plans.movies.jobs import network_forward_pass
from tabscore.plans.salary.feature_jobs import holdout_split
from tabscore.plans.uploads.jobs import (
    averaged_model_predictions,
    ingest_prediction_uploads,
    score_uploaded_models,
)
from tabscore.sources.tables import read_table
from tests.query_plans import assert_scalable, get_query_plan


def test_assert_scalable_rejects_unscalable_plans(spark):
    df = spark.range(3)
    windowed_dfs = [
        df.select(F.sum("id").over(window))
        for window in (Window.orderBy("id"), Window.partitionBy())
    ]
    for unscalable_df in [df.join(df.toDF("other"), expr("id < other")), *windowed_dfs]:
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)


@pytest.mark.parametrize(
    "job", [failed_check_rows, gradebook_reconcile, network_forward_pass, holdout_split]
)
def test_row_level_jobs_do_not_shuffle(spark, small_data, job):
    assert "Exchange" not in get_query_plan(job(spark, small_data))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_query_plan(majority_vote(spark, small_data), "formatted")
    assert "EqualTo(question,q2)" in plan
    assert "actual" not in plan


def test_scoring_shuffles_only_partial_aggregates(spark, small_data):
    plan = get_query_plan(entrant_regression_metrics(spark, small_data))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert "submitted_at" not in plan


def test_grade_distribution_reuses_exchange_for_total(spark, small_data):
    distribution_df = grade_distribution(spark, small_data)
    distribution_df.collect()
    assert "ReusedExchange" in get_query_plan(distribution_df)


@pytest.mark.parametrize(
    ("job", "parses"), [(indicator_yearly_series, 0), (airport_state_centroids, 1)]
)
def test_json_files_are_not_reparsed(spark, small_data, job, parses):
    assert (
        get_query_plan(job(spark, small_data)).count("from_json(StructField(document")
        == parses
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (grade_exam_checks, "check_outputs"),
        (ingest_prediction_uploads, "uploads"),
        (score_uploaded_models, "uploads"),
        (indicator_yearly_series, "map_files"),
        (scan_map_features, "map_files"),
        (upsert_latest_predictions, "submissions"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_scans_source_table_once_for_all_outputs(
    spark, small_data, monkeypatch, no_broadcasts, job, name
):
    rows_read = spark.sparkContext.accumulator(0)

    def spy_read_table(session, folder, table_name):
        df = read_table(session, folder, table_name)
        instrumented_df = df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        )
        return instrumented_df if table_name == name else df

    reader_module = (
        "tabscore.sources.map_files" if name == "map_files" else job.__module__
    )
    monkeypatch.setattr(f"{reader_module}.read_table", spy_read_table)
    job(spark, small_data).collect()
    assert rows_read.value == read_table(spark, small_data, name).count()


def test_superseded_uploads_are_dropped_before_the_shuffle(spark, small_data):
    assert "row_number(), 1, Partial" in get_query_plan(
        averaged_model_predictions(spark, small_data)
    )


def test_segment_errors_repartitions_to_bound_task_size_before_aggregating(
    spark, monkeypatch
):
    monkeypatch.setattr(audits, "_TASK_ROWS", (100, 100))
    truth_df = spark.range(10).selectExpr("id", "id % 2 as role", "100D as actual")
    submissions_df = spark.range(1300).selectExpr(
        "string(id div 10) as student_id", "id % 10 as id", "110D as salary_average"
    )
    errors_df = audits.segment_errors(submissions_df, truth_df, ["role"])
    post_shuffle, pre_shuffle = re.split(
        r"hashpartitioning\(segment_no#\w+, student_id#\w+, 13\)",
        get_query_plan(errors_df),
    )
    assert "partial_avg" in post_shuffle and "partial_avg" not in pre_shuffle
    assert sorted(row[:4] for row in errors_df.collect()) == [
        (0, 650, 130, 5),
        (1, 650, 130, 5),
    ]
