"""DuckDB SQL equivalents of the contest jobs, using default parameters."""

MATCHED_CTE = """
matched AS (
    SELECT s.student_id, s.id, s.submitted_at, t.salary_average AS y,
           CASE WHEN isfinite(s.salary_average) THEN s.salary_average END AS p
    FROM submissions s JOIN salary_truth t USING (id)
)"""

AFTER_DEADLINE = "> TIMESTAMPTZ '2025-03-15 00:00:00+00'"

SCORES_CTE = f"""{MATCHED_CTE},
scores AS (
    SELECT student_id, count(*) AS n,
           CASE WHEN count(p) = count(*) THEN 100 * sqrt(coalesce(avg(((y - p) / nullif(y, 0)) ** 2), 0)) END AS s,
           CASE WHEN count(p) = count(*) THEN avg(p) END AS mean_p,
           CASE WHEN count(p) = count(*) THEN stddev_pop(p) END AS std_p,
           coalesce(bool_or(p < 0), false) AS has_negative,
           coalesce(bool_or(p < 1000 OR p > 1000000), false) AS has_extreme,
           count(DISTINCT p) = 1 AS is_constant,
           coalesce(bool_or(submitted_at {AFTER_DEADLINE}), false) AS is_late
    FROM matched GROUP BY student_id
)"""

_PENALTY_FACTOR = "if(has_negative, 1.1e0, 1) * if(has_extreme, 1.05e0, 1) * if(is_constant, 1.2e0, 1)"

_RESULTS_CTE = f"""{SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (ORDER BY round(s, 9) NULLS LAST)::INT AS rank, count(*) OVER () AS entrants,
           CASE WHEN s <= 10 THEN 1 WHEN s <= 15 THEN 2 WHEN s <= 20 THEN 3 WHEN s <= 25 THEN 4
                WHEN s <= 30 THEN 5 WHEN s <= 35 THEN 6 ELSE 7 END AS tier
    FROM scores
),
results AS (
    SELECT student_id, round_even(s, 4) AS rmspe, rank, round_even(100e0 * (rank - 1) / entrants, 2) AS percentile,
           round_even(s / 25, 4) AS competition_score, tier, round_even(s * {_PENALTY_FACTOR}, 4) AS penalty_rmspe,
           round_even(if(s > 100, 0, 100 - s), 2) AS inverse_score, n AS num_predictions,
           round_even(round(100 * mean_p, 5), 0) / 100 AS avg_prediction, round_even(std_p, 2) AS std_prediction,
           s, ['A+', 'A', 'B+', 'B', 'C+', 'C', 'F'][tier] AS grade
    FROM ranked
)"""

ENTRANT_RESULTS = f"WITH {_RESULTS_CTE} SELECT * EXCLUDE (s, grade) FROM results"

CLASS_SUMMARY = f"""
WITH {_RESULTS_CTE}
SELECT count(*) AS total_students,
       first(student_id ORDER BY rmspe, student_id) FILTER (s IS NOT NULL) AS winner,
       first(student_id ORDER BY rmspe DESC, student_id) FILTER (s IS NOT NULL) AS worst_student,
       min(rmspe) AS best_rmspe, max(rmspe) AS worst_rmspe, median(rmspe) AS median_rmspe,
       avg(rmspe) AS mean_rmspe, stddev_samp(rmspe) AS std_rmspe,
       count(*) FILTER (competition_score < 1) AS students_below_baseline,
       count(*) FILTER (competition_score > 1) AS students_above_baseline
FROM results"""

TOP_TEN = f"""
WITH {_RESULTS_CTE}
SELECT row_number() OVER (ORDER BY rmspe, student_id)::INT AS position, rank, student_id, rmspe, grade, percentile,
       competition_score AS vs_baseline, printf('%.2f%%', s) AS rmspe_text, printf('%.3fx', s / 25) AS baseline_text
FROM results WHERE s IS NOT NULL ORDER BY position LIMIT 10"""

GRADE_DISTRIBUTION = f"""
WITH {_RESULTS_CTE}
SELECT tier, grade, count(*) AS students, 100e0 * count(*) / (SELECT count(*) FROM results) AS percentage
FROM results GROUP BY tier, grade"""

ENTRANT_REPORTS = f"""
WITH {_RESULTS_CTE}
SELECT student_id, rmspe, rank() OVER (ORDER BY rmspe) - 1 AS better_students,
       rank() OVER (ORDER BY rmspe DESC) - 1 AS worse_students,
       avg(rmspe) OVER () AS class_mean, median(rmspe) OVER () AS class_median,
       penalty_rmspe > rmspe AS penalty_applied, if(competition_score < 1, 'Better', 'Worse') AS vs_baseline,
       if(rmspe > median(rmspe) OVER (), 'above', 'below') AS vs_median,
       avg_prediction, '$' || format('{{:,.2f}}', avg_prediction) AS avg_prediction_text
FROM results WHERE s IS NOT NULL"""

BASELINE_SIDES = f"""
WITH {_RESULTS_CTE}
SELECT student_id, rmspe, competition_score, ['below', 'equal', 'above'][2 + sign(competition_score - 1)] AS side,
       row_number() OVER (ORDER BY rmspe, student_id) = 1 AS is_best,
       row_number() OVER (ORDER BY rmspe DESC, student_id) = 1 AS is_worst
FROM results WHERE s IS NOT NULL"""

SCORE_HISTOGRAM = f"""
WITH {_RESULTS_CTE},
span AS (
    SELECT min(rmspe) - if(min(rmspe) = max(rmspe), 0.5, 0) AS low,
           max(rmspe) + if(min(rmspe) = max(rmspe), 0.5, 0) AS high
    FROM results HAVING count(rmspe) > 0
),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 20) AS lower_edge,
           if(bin = 20, high, low + bin * ((high - low) / 20)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(rmspe) AS students
FROM bins LEFT JOIN results ON rmspe >= lower_edge AND (rmspe < upper_edge OR bin = 20) GROUP BY ALL"""

SCORE_BOX_STATS = f"""
WITH {_RESULTS_CTE},
boxed AS (
    SELECT rmspe AS v, quantile_cont(rmspe, 0.25) OVER () AS a, quantile_cont(rmspe, 0.75) OVER () AS b FROM results
),
fenced AS (SELECT *, v < a - 1.5 * (b - a) AS is_low, v > b + 1.5 * (b - a) AS is_high FROM boxed)
SELECT count(v) AS students, min(a) AS q1, median(v) AS median, min(b) AS q3,
       least(min(v) FILTER (NOT is_low), min(a)) AS lower_whisker,
       greatest(max(v) FILTER (NOT is_high), min(b)) AS upper_whisker,
       count(*) FILTER (is_low) AS low_outliers, count(*) FILTER (is_high) AS high_outliers
FROM fenced"""

PENALTIES = f"""
WITH {SCORES_CTE}
SELECT student_id, has_negative, has_extreme, is_constant, is_late,
       {_PENALTY_FACTOR} * if(is_late, 1.15e0, 1) AS factor, s * factor AS penalty_rmspe
FROM scores"""

COVERAGE = """
WITH checked AS (
    SELECT s.*, t.salary_average AS y, count(*) OVER (PARTITION BY student_id, s.id) AS copies
    FROM submissions s LEFT JOIN salary_truth t ON s.id = t.id
)
SELECT student_id, count(*) AS total_rows, count(*) - count(id) AS null_id_rows,
       count(id) - count(y) AS unknown_id_rows, count(y) AS matched_rows,
       count(DISTINCT id) FILTER (y IS NOT NULL) AS matched_ids,
       count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
       count(y) FILTER (isfinite(salary_average) IS NOT TRUE) AS missing_predictions,
       count(*) FILTER (y = 0) AS zero_truth_rows, matched_rows > 0 AND missing_predictions = 0 AS scorable
FROM checked GROUP BY student_id"""

REGRESSION_METRICS = f"""
WITH {MATCHED_CTE},
whole AS (SELECT student_id, y, if(bool_and(p IS NOT NULL) OVER (PARTITION BY student_id), p, NULL) AS p FROM matched)
SELECT student_id, count(*) AS n, sum((y - p) ** 2) AS sse, sse / n AS mse, sqrt(mse) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN (sse = 0)::DOUBLE ELSE 1 - mse / var_pop(y) END AS r2,
       if(count(p) = 0, NULL, sqrt(coalesce(avg(((y - p) / nullif(y, 0)) ** 2), 0))) AS rmspe_ratio
FROM whole GROUP BY student_id"""

SEGMENT_ERRORS = f"""
WITH {MATCHED_CTE}
SELECT country, role, count(*) AS predictions, count(DISTINCT student_id) AS entrants, count(DISTINCT id) AS test_rows,
       100 * sqrt(avg(((y - p) / y) ** 2)) AS rmspe, 100 * avg((p - y) / y) AS mean_pct_error
FROM matched JOIN salary_test USING (id) WHERE p IS NOT NULL AND y <> 0 GROUP BY country, role"""

DAILY_SCORES = f"""
WITH {MATCHED_CTE},
dated AS (SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS day FROM matched WHERE submitted_at IS NOT NULL)
SELECT DISTINCT ON (student_id, day) student_id, day, count(*) OVER (PARTITION BY student_id, day) AS day_predictions,
       count(*) OVER so_far AS total_predictions,
       CASE WHEN count(p) OVER so_far = count(*) OVER so_far
            THEN 100 * sqrt(coalesce(avg(((y - p) / nullif(y, 0)) ** 2) OVER so_far, 0)) END AS rmspe_to_date
FROM dated WINDOW so_far AS (PARTITION BY student_id ORDER BY day)"""

LATEST_PREDICTIONS = """
WITH cleaned AS (
    SELECT student_id, id, if(isfinite(salary_average), salary_average, NULL) AS salary_average, submitted_at
    FROM submissions WHERE id IS NOT NULL
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY student_id, id ORDER BY submitted_at DESC NULLS LAST, salary_average DESC NULLS LAST
) = 1"""
