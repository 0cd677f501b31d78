"""DuckDB batch queries that define the expected final results of the streaming jobs."""

from tabscore.plans.contest.sql import AFTER_DEADLINE, SCORES_CTE
from tabscore.plans.exams.sql import GRADED_CTE, PASS_COUNTS
from tabscore.plans.uploads.sql import VALID_LINES_CTES

FINAL_LEADERBOARD = f"""
WITH {SCORES_CTE}
SELECT student_id, n AS num_predictions, s AS rmspe, rank() OVER (ORDER BY round(s, 9) NULLS LAST)::INT AS rank
FROM scores"""

HOURLY_COUNTS = f"""
WITH distinct_rows AS (
    SELECT DISTINCT student_id, id, if(isfinite(salary_average), salary_average, NULL) AS p, submitted_at
    FROM submissions WHERE submitted_at IS NOT NULL
)
SELECT to_timestamp(floor(epoch_us(submitted_at) / 3600000000) * 3600) AS hour_start, count(*) AS predictions,
       count(*) - count(p) AS missing_predictions, count(*) FILTER (submitted_at {AFTER_DEADLINE}) AS after_deadline
FROM distinct_rows GROUP BY hour_start"""

CURRENT_PREDICTIONS = f"""
WITH {VALID_LINES_CTES} SELECT student_id, model, line_no, upload_id, id, salary_average FROM good WHERE is_current"""

CASE_PASS_RATES = f"WITH {GRADED_CTE} SELECT question, test_id, {PASS_COUNTS} FROM graded GROUP BY 1, 2"
