"""DuckDB reference queries for the exam jobs."""


def _parse_number_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({column} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND isfinite({value}) THEN {value} END"


_VOTED_CTE = """
ballots AS (
    SELECT votes, unnest(votes) AS label, generate_subscripts(votes, 1) AS place
    FROM (SELECT DISTINCT votes FROM check_outputs WHERE question = 'q2')
),
tallies AS (SELECT votes, label, count(*) AS n, min(place) AS seen FROM ballots WHERE label IS NOT NULL GROUP BY ALL),
winners AS (
    SELECT votes, first(label ORDER BY n DESC, seen) AS winner, max(n) AS most, sum(n) AS total,
           list(n ORDER BY n DESC)[2] AS second_most
    FROM tallies GROUP BY votes
),
voted AS (SELECT * FROM check_outputs LEFT JOIN winners USING (votes))"""

GRADED_CTE = f"""{_VOTED_CTE},
graded AS (
    SELECT *, {_parse_number_sql("expected")} AS e, {_parse_number_sql("actual")} AS a, {_parse_number_sql("actual_class")} AS c,
           (CASE WHEN question IN ('q1', 'q5_fwd') THEN abs(e - a) < 0.0001
                 WHEN question = 'q5_train' THEN abs(e - a) < 0.01
                 WHEN question = 'q3' THEN e = a
                 WHEN question = 'q4' THEN abs(e - a) < 0.05 AND c = if(e >= 0.5, 1, 0)
                 WHEN question = 'q2' THEN actual = winner END) IS TRUE AS correct
    FROM voted
)"""

PASS_COUNTS = "count(*) FILTER (correct) AS passed, count(*) AS total, 100e0 * passed / count(*) AS pass_pct"

STUDENT_PASS_RATES = f"WITH {GRADED_CTE} SELECT student_id, question, {PASS_COUNTS} FROM graded GROUP BY 1, 2"

CHECK_ROWS = f"""
WITH {GRADED_CTE}
SELECT student_id, question, test_id,
       if(question = 'q2', '[' || array_to_string([coalesce(chr(39) || v || chr(39), 'None') FOR v IN votes], ', ')
          || ']', NULL) AS input_votes,
       if(question = 'q2', winner, expected) AS expected, actual,
       if(question = 'q4', (e >= 0.5)::INT, NULL) AS expected_class,
       if(question = 'q4', actual_class, NULL) AS actual_class, correct
FROM graded"""

FAILED_CASES = f"""
WITH {GRADED_CTE}
SELECT student_id, question, test_id, a AS actual_number, if(a IS NULL, actual, NULL) AS actual_text,
       CASE WHEN coalesce(actual, '') = '' THEN 'no_answer'
            WHEN if(question = 'q2', regexp_matches(actual, '^[Ee][Rr][Rr][Oo][Rr]'), a IS NULL) THEN 'error'
            ELSE 'mismatch' END AS reason
FROM graded WHERE NOT correct"""

VOTE_OUTCOMES = f"""
WITH {_VOTED_CTE}
SELECT student_id, test_id, winner, coalesce(most, 0)::INT AS winner_votes, coalesce(total, 0)::INT AS total_votes,
       (most = second_most) IS TRUE AS is_tie
FROM voted WHERE question = 'q2'"""

COMPARED_MARKS = f"""
WITH {GRADED_CTE},
shares AS (SELECT student_id, question, avg(correct::INT) AS share FROM graded GROUP BY ALL),
sheets AS (
    SELECT student_id, book.student_id IS NOT NULL AS is_listed,
           unnest(['q1', 'q2', 'q3', 'q4', 'q5_fwd', 'q5_train']) AS question,
           unnest([12, 10, 5, 5, 6, 7]) AS max_marks,
           unnest([ct_q1, ct_q2, ct_q3, ct_q4, ct_q5, ct_q6]) AS entered_marks
    FROM (SELECT DISTINCT student_id FROM check_outputs) LEFT JOIN gradebook_second book USING (student_id)
)
SELECT student_id, question, max_marks, max_marks * coalesce(share, 0) AS auto_marks,
       sum(auto_marks) OVER (PARTITION BY student_id) AS auto_total, entered_marks,
       CASE WHEN NOT is_listed THEN NULL WHEN abs(coalesce(entered_marks, 0) - auto_marks) <= 0.000001 THEN 0
            ELSE coalesce(entered_marks, 0) - auto_marks END AS difference
FROM sheets LEFT JOIN shares USING (student_id, question)"""
