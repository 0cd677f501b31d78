"""Check that every job with an equivalent SQL query matches the DuckDB result."""

import pytest
from pyspark.sql import DataFrame

from tabscore.plans.contest import jobs as contest
from tabscore.plans.contest import sql as contest_sql
from tabscore.plans.costs import jobs as costs
from tabscore.plans.costs import sql as costs_sql
from tabscore.plans.exams import jobs as exams
from tabscore.plans.exams import sql as exams_sql
from tabscore.plans.gradebooks import jobs as gradebooks
from tabscore.plans.gradebooks import sql as gradebooks_sql
from tabscore.plans.maps import jobs as maps
from tabscore.plans.maps import sql as maps_sql
from tabscore.plans.movies import jobs as movies
from tabscore.plans.movies import sql as movies_sql
from tabscore.plans.salary import feature_jobs as salary
from tabscore.plans.salary import sql as salary_sql
from tabscore.plans.trends import jobs as trends
from tabscore.plans.trends import sql as trends_sql
from tabscore.plans.uploads import jobs as uploads
from tabscore.plans.uploads import sql as uploads_sql
from tabscore.streaming import jobs as streams
from tabscore.streaming import sql as streams_sql
from tests.comparison import assert_matches_sql
from tests.query_plans import assert_scalable

SQL_BY_JOB = {
    contest.score_submissions: contest_sql.ENTRANT_RESULTS,
    contest.competition_dashboard: contest_sql.CLASS_SUMMARY,
    contest.leaderboard_top_ten: contest_sql.TOP_TEN,
    contest.grade_distribution: contest_sql.GRADE_DISTRIBUTION,
    contest.entrant_reports: contest_sql.ENTRANT_REPORTS,
    contest.baseline_comparison: contest_sql.BASELINE_SIDES,
    contest.score_histogram: contest_sql.SCORE_HISTOGRAM,
    contest.score_box_stats: contest_sql.SCORE_BOX_STATS,
    contest.submission_penalties: contest_sql.PENALTIES,
    contest.submission_coverage_audit: contest_sql.COVERAGE,
    contest.entrant_regression_metrics: contest_sql.REGRESSION_METRICS,
    contest.error_by_segment: contest_sql.SEGMENT_ERRORS,
    contest.daily_score_history: contest_sql.DAILY_SCORES,
    contest.upsert_latest_predictions: contest_sql.LATEST_PREDICTIONS,
    uploads.upload_file_audit: uploads_sql.UPLOAD_AUDIT,
    uploads.ingest_prediction_uploads: uploads_sql.UPLOADED_PREDICTIONS,
    uploads.quarantined_prediction_lines: uploads_sql.INVALID_LINES,
    uploads.score_uploaded_models: uploads_sql.MODEL_SCORES,
    uploads.averaged_model_predictions: uploads_sql.ENSEMBLE_PREDICTIONS,
    uploads.rank_descent_curves: uploads_sql.CURVE_RANKING,
    uploads.curve_segments: uploads_sql.CURVE_SEGMENTS,
    exams.grade_exam_checks: exams_sql.STUDENT_PASS_RATES,
    exams.exam_check_files: exams_sql.CHECK_ROWS,
    exams.coding_test_marks: exams_sql.COMPARED_MARKS,
    exams.failed_check_rows: exams_sql.FAILED_CASES,
    exams.majority_vote: exams_sql.VOTE_OUTCOMES,
    gradebooks.gradebook_final_totals: gradebooks_sql.FINAL_TOTALS,
    gradebooks.gradebook_section_totals: gradebooks_sql.SECTION_TOTALS,
    gradebooks.gradebook_reconcile: gradebooks_sql.DISAGREEING_TOTALS,
    gradebooks.align_gradebook_cohorts: gradebooks_sql.ALIGNED_COHORTS,
    costs.cost_column_profile: costs_sql.COLUMN_PROFILE,
    costs.cost_group_medians: costs_sql.AREA_MEDIANS,
    costs.impute_cost_medians: costs_sql.IMPUTED_PRICES,
    costs.cost_indices: costs_sql.COST_INDICES,
    salary.salary_csv_round_trip: salary_sql.CSV_ROUND_TRIP,
    salary.category_value_counts: salary_sql.VALUE_COUNTS,
    salary.salary_group_stats: salary_sql.GROUP_STATS,
    salary.enrich_city_costs: salary_sql.CITY_COSTS,
    salary.enrich_state_costs: salary_sql.STATE_COSTS,
    salary.enrich_fallback_costs: salary_sql.FALLBACK_COSTS,
    salary.country_role_features: salary_sql.COUNTRY_ROLE_FEATURES,
    salary.frequency_encode: salary_sql.FREQUENCIES,
    salary.one_hot_encode: salary_sql.INDICATORS,
    salary.baseline_features: salary_sql.BASELINE_FEATURES,
    salary.standardize_features: salary_sql.STANDARDISED_FEATURES,
    salary.engineered_features: salary_sql.ENGINEERED_FEATURES,
    salary.compact_features: salary_sql.COMPACT_FEATURES,
    movies.nearest_movies: movies_sql.NEAREST_MOVIES,
    movies.knn_genre: movies_sql.NEIGHBOUR_VOTES,
    movies.naive_bayes_genre: movies_sql.NAIVE_BAYES_GENRES,
    movies.network_forward_pass: movies_sql.FORWARD_PASS,
    movies.movie_density_gradient: movies_sql.DENSITY_GRADIENT,
    maps.indicator_yearly_series: maps_sql.YEARLY_SERIES,
    maps.map_income_series: maps_sql.REGION_INCOME,
    maps.scan_map_features: maps_sql.MAP_FEATURES,
    maps.convert_map_features: maps_sql.FEATURE_POSITIONS,
    maps.airport_state_centroids: maps_sql.STATE_CENTROIDS,
    maps.airports_in_box: maps_sql.NEARBY_AIRPORTS,
    maps.closest_airport_pair: maps_sql.CLOSEST_AIRPORTS,
    trends.month_of_year_means: trends_sql.MONTHLY_MEANS,
    trends.running_totals: trends_sql.RUNNING_TOTALS,
    trends.resample_event_series: trends_sql.MINUTE_SERIES,
    trends.mean_angle_by_dimension: trends_sql.MEAN_ANGLES,
    streams.stream_leaderboard: streams_sql.FINAL_LEADERBOARD,
    streams.stream_hourly_submissions: streams_sql.HOURLY_COUNTS,
    streams.stream_upload_intake: streams_sql.CURRENT_PREDICTIONS,
    streams.stream_pass_rates: streams_sql.CASE_PASS_RATES,
}


@pytest.fixture
def stored_steps(spark, monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames a job checkpoints, since checkpointing truncates their lineage in the final plan."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def capture_checkpoint(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_checkpoint)
    return captured_dfs


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql_and_has_scalable_plan(spark, medium_data, stored_steps, job):
    result_df = job(spark, medium_data)
    assert_matches_sql(result_df, medium_data, SQL_BY_JOB[job])
    for df in [*stored_steps, result_df]:
        assert_scalable(df)


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        contest.score_submissions,
        contest.submission_coverage_audit,
        contest.error_by_segment,
        uploads.score_uploaded_models,
        salary.enrich_city_costs,
        salary.enrich_fallback_costs,
        salary.country_role_features,
        salary.one_hot_encode,
        salary.engineered_features,
        movies.nearest_movies,
        maps.map_income_series,
        maps.closest_airport_pair,
        streams.stream_leaderboard,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_sql_with_broadcast_joins_disabled(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), small_data, SQL_BY_JOB[job])
