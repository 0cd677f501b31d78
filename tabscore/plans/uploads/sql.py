"""DuckDB SQL equivalents of the upload jobs, using default parameters."""

from tabscore.plans.contest.sql import AFTER_DEADLINE

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_AUDIT_CTES = r"""
named AS (
    SELECT *, regexp_split_to_array(body, '\r?\n') AS lines,
           nullif(regexp_extract(file_name, '^([A-Za-z0-9]+)-(LR|NN|q2)\.csv$', 1), '') AS student_id,
           nullif(regexp_extract(file_name, '^([A-Za-z0-9]+)-(LR|NN|q2)\.csv$', 2), '') AS kind
    FROM uploads
),
checked AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'bad_name' WHEN coalesce(body, '') = '' THEN 'empty'
                   WHEN kind <> 'q2' AND lines[1] <> 'ID,salary_average' THEN 'bad_header' ELSE 'ok' END AS status
    FROM named
),
audited AS (
    SELECT *, status = 'ok' AND row_number() OVER (
        PARTITION BY student_id, kind, status ORDER BY uploaded_at DESC, upload_id DESC
    ) = 1 AS is_current
    FROM checked
)"""

VALID_LINES_CTES = f"""{_AUDIT_CTES},
numbered AS (
    SELECT upload_id, student_id, kind AS model, is_current, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM audited WHERE status = 'ok' AND kind <> 'q2'
),
good AS (
    SELECT upload_id, line_no, student_id, model, try_cast(split_part(line, ',', 1) AS BIGINT) AS id,
           try_cast(split_part(line, ',', 2) AS DOUBLE) AS salary_average, is_current
    FROM numbered
    WHERE regexp_full_match(line, '[0-9]{{1,18}},({_NUMBER_PATTERN})?') AND (line LIKE '%,' OR isfinite(salary_average))
)"""

UPLOAD_AUDIT = f"""
WITH {_AUDIT_CTES}
SELECT upload_id, student_id, kind, status, uploaded_at {AFTER_DEADLINE} AS is_late, is_current FROM audited"""

UPLOADED_PREDICTIONS = (
    f"WITH {VALID_LINES_CTES} SELECT * EXCLUDE (is_current) FROM good"
)

INVALID_LINES = f"""
WITH {VALID_LINES_CTES}
SELECT upload_id, line_no, line
FROM (SELECT * FROM numbered QUALIFY line <> '' OR line_no < max(line_no) OVER (PARTITION BY upload_id))
ANTI JOIN good USING (upload_id, line_no) WHERE line_no > 1"""

MODEL_SCORES = f"""
WITH {VALID_LINES_CTES},
errors AS (
    SELECT upload_id, CASE WHEN count(g.salary_average) = count(*) THEN 100 * sqrt(coalesce(
        avg(((t.salary_average - g.salary_average) / nullif(t.salary_average, 0)) ** 2), 0)) END AS score
    FROM good g JOIN salary_truth t USING (id) GROUP BY upload_id
),
paired AS (
    SELECT student_id, max(score) FILTER (kind = 'LR') AS lr, max(score) FILTER (kind = 'NN') AS nn
    FROM audited LEFT JOIN errors USING (upload_id) WHERE is_current AND kind <> 'q2' GROUP BY student_id
)
SELECT student_id, lr AS lr_rmspe, nn AS nn_rmspe, lr - nn AS nn_gain,
       CASE WHEN round(lr, 9) <= coalesce(round(nn, 9), 'inf') THEN 'LR'
            WHEN nn IS NOT NULL THEN 'NN' END AS best_model,
       if(lr IS NULL, NULL, rank() OVER (ORDER BY round(lr, 9) NULLS LAST))::INT AS lr_rank,
       if(nn IS NULL, NULL, rank() OVER (ORDER BY round(nn, 9) NULLS LAST))::INT AS nn_rank
FROM paired"""

ENSEMBLE_PREDICTIONS = f"""
WITH {VALID_LINES_CTES},
last_lines AS (
    SELECT * FROM good WHERE is_current QUALIFY line_no = max(line_no) OVER (PARTITION BY upload_id, id)
)
SELECT student_id, id, lr.salary_average AS lr_prediction, nn.salary_average AS nn_prediction,
       (lr.salary_average + nn.salary_average) / 2 AS ensemble_prediction
FROM last_lines lr JOIN last_lines nn USING (student_id, id) WHERE lr.model = 'LR' AND nn.model = 'NN'"""

_SEGMENT_CTES = f"""{_AUDIT_CTES},
curve_lines AS (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM audited WHERE kind = 'q2'
),
points AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS point_no,
           try_cast(split_part(line, ',', 1) AS DOUBLE) AS x, try_cast(split_part(line, ',', 2) AS DOUBLE) AS y,
           CASE WHEN y <= 1 THEN sqrt(2 * 9.81e0 * (1 - y)) END AS speed
    FROM curve_lines WHERE line <> '' AND NOT (line_no = 1 AND line = 'x,y')
    QUALIFY count(*) OVER (PARTITION BY upload_id) = 100 AND bool_and(
        (regexp_full_match(line, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}') AND isfinite(x) AND isfinite(y)) IS TRUE
    ) OVER (PARTITION BY upload_id)
),
legs AS (
    SELECT a.upload_id, a.point_no::INT AS segment_no, b.x - a.x AS dx, b.y - a.y AS dy,
           sqrt(dx * dx + dy * dy) AS length, if(length = 0, 0, atan2(a.y - b.y, dx)) AS angle,
           length / nullif((a.speed + b.speed) / 2, 0) AS travel_time
    FROM points a JOIN points b ON a.upload_id = b.upload_id AND a.point_no + 1 = b.point_no
)"""

CURVE_SEGMENTS = f"WITH {_SEGMENT_CTES} SELECT * FROM legs"

CURVE_RANKING = f"""
WITH {_SEGMENT_CTES},
verdicts AS (
    SELECT upload_id,
           CASE WHEN bool_or(point_no = 1 AND (x <> 0 OR y <> 1) OR point_no = 100 AND y <> 0) THEN 'wrong_ends'
                WHEN bool_or(point_no > 1 AND 2 * 9.81e0 * (1 - y) <= 0.001) THEN 'stuck' ELSE 'ok' END AS verdict
    FROM points GROUP BY upload_id
),
timed AS (
    SELECT student_id, upload_id, coalesce(verdict, 'malformed') AS status,
           CASE verdict WHEN 'ok' THEN total WHEN 'stuck' THEN 100000 END AS descent_time
    FROM audited LEFT JOIN verdicts USING (upload_id)
    LEFT JOIN (SELECT upload_id, sum(travel_time) AS total FROM legs GROUP BY upload_id) USING (upload_id)
    WHERE kind = 'q2'
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
SELECT *, if(descent_time IS NULL, NULL, rank() OVER (ORDER BY round(descent_time, 9) NULLS LAST))::INT AS rank
FROM timed"""
