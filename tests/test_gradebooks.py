import numpy as np
import pandas as pd
import pytest

from tabscore.plans.gradebooks import jobs, sql
from tests.comparison import assert_matches_sql, assert_rows, delivered
from tests.plain_models import least_squares, standardise


def test_totals_round_half_up_despite_floating_point_error(spark, data_folder):
    marks = {"test_0": 0.7, "test_1": 0.1, "test_2": 0.6, "exam_a": 0.2}
    assert 0.7 + 0.6 + 0.2 < 1.5
    data_dir = data_folder(
        gradebook_first=[{"student_id": "half", **marks}, {"student_id": "blank"}]
    )
    assert_rows(
        jobs.gradebook_final_totals(spark, data_dir),
        [("half", 1.3, 1.3, 0.2, 2), ("blank", 0, 0, 0, 0)],
    )


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        (jobs.gradebook_final_totals, "gradebook_first", sql.FINAL_TOTALS),
        (jobs.gradebook_section_totals, "gradebook_second", sql.SECTION_TOTALS),
    ],
    ids=["first", "second"],
)
def test_reads_csv_gradebook_with_missing_values(
    spark, small_data, tmp_path, output_dir, job, name, statement
):
    gradebook = pd.read_parquet(f"{small_data}/{name}.parquet", dtype_backend="pyarrow")
    gradebook.to_csv(tmp_path / f"{name}.csv", index=False)
    totals_df = job(spark, str(tmp_path), output_dir)
    assert_matches_sql(totals_df, small_data, statement)
    assert set(delivered(output_dir, "gradebook")[0]) >= {
        *gradebook.columns,
        *totals_df.columns,
    }


def test_reconciliation_rounds_rubrics_and_treats_nulls_as_zero(spark, data_folder):
    matching_row = {
        "student_id": "a",
        "project_midterm": 2,
        "mid_idea": 0.7,
        "mid_depth": 0.6,
        "mid_code": 0.2,
    }
    mismatched_row = {"student_id": "b", "ct_q1": 1.5, "project_final": 3}
    result_df = jobs.gradebook_reconcile(
        spark, data_folder(gradebook_second=[matching_row, mismatched_row])
    )
    assert_rows(
        result_df,
        [("b", "coding_test", None, 1.5, -1.5), ("b", "project_final", 3, 0, 3)],
    )


@pytest.mark.parametrize("degenerate", [False, True])
def test_exam_prediction_matches_numpy(
    spark, small_data, tmp_path, output_dir, degenerate
):
    first, second = (
        pd.read_parquet(f"{small_data}/gradebook_{name}.parquet")
        for name in ("first", "second")
    )
    if degenerate:
        first = first.assign(coding_test=np.nan, project_final=0.1, test_2=first.test_1)
        second = second.assign(project_midterm=np.nan)
    first.to_parquet(tmp_path / "gradebook_first.parquet")
    second.to_parquet(tmp_path / "gradebook_second.parquet")

    second = second.assign(
        test_1=second.filter(like="t1_q").sum(axis=1),
        test_2=second.filter(like="t2_q").sum(axis=1),
    )
    feature_cols = [
        "dual_degree",
        "coding_test",
        "test_1",
        "test_2",
        "project_midterm",
        "project_final",
    ]
    x_train, x_test = (
        standardise(
            gradebook[feature_cols].fillna(gradebook[feature_cols].median()).fillna(0)
        )
        for gradebook in (first, second)
    )
    exam_totals = (first.exam_a + first.exam_b).dropna()
    weights, intercept = least_squares(x_train.loc[exam_totals.index], exam_totals)
    predictions_df = jobs.predict_exam_marks(spark, str(tmp_path), output_dir)
    assert_rows(predictions_df, zip(second.student_id, x_test @ weights + intercept))
    assert len(delivered(output_dir, "predicted_exam_totals")) == len(second)
