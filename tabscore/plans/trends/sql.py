"""DuckDB SQL reference queries for the trend jobs, using default parameters."""

MONTHLY_MEANS = """
WITH dated AS (
    SELECT month(o_orderdate)::INT AS month, o_totalprice AS value
    FROM orders WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
)
SELECT month, count(*) AS row_count, avg(value) AS mean_value, month BETWEEN 3 AND 8 AS is_selected,
       (SELECT avg(value) FROM dated WHERE month BETWEEN 3 AND 8) AS selected_mean
FROM dated GROUP BY month"""

RUNNING_TOTALS = """
WITH steps AS (SELECT *, if(isfinite(value), value, 0) AS step FROM events)
SELECT user_id, count(*) OVER so_far AS position, event_id, step, 100 + sum(step) OVER so_far AS running_total
FROM steps
WINDOW so_far AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, step ROWS UNBOUNDED PRECEDING)"""

MEAN_ANGLES = """
WITH usable AS (
    SELECT embedding::DOUBLE[] AS v, row_number() OVER (ORDER BY vec_id) AS position FROM embeddings
    WHERE len(list_filter(embedding, lambda element: isfinite(element))) = len(embedding)
),
pairs AS (
    SELECT a.v AS u, b.v AS w, unnest(range(2, least(len(a.v), len(b.v)) + 1))::INT AS dimension
    FROM usable a JOIN usable b ON a.position + 1 = b.position WHERE a.position % 2 = 1
),
cut AS (SELECT dimension, u[:dimension] AS a, w[:dimension] AS b FROM pairs)
SELECT dimension, count(*) AS pairs, avg(degrees(acos(list_cosine_similarity(a, b)))) AS mean_angle,
       avg(list_distance(a, b)) AS mean_distance
FROM cut WHERE list_dot_product(a, a) > 0 AND list_dot_product(b, b) > 0 GROUP BY dimension"""

MINUTE_SERIES = """
WITH observed AS MATERIALIZED (
    SELECT event_type, dense_rank() OVER (ORDER BY event_type) AS series, epoch_us(ts) AS t,
           first(value ORDER BY event_id DESC, value DESC) AS value
    FROM events WHERE ts IS NOT NULL AND isfinite(value) GROUP BY event_type, ts
),
wanted AS (
    SELECT *, epoch_us(TIMESTAMP '2024-01-01') + 60000000 * step AS t
    FROM (SELECT *, unnest(range(44640)) AS step FROM (SELECT DISTINCT event_type, series FROM observed))
)
SELECT w.event_type, DATE '2024-01-01' + (step // 1440)::INT AS day, (step % 1440)::INT AS minute_of_day,
       coalesce(a.value + (b.value - a.value) * (w.t - a.t) / (b.t - a.t), a.value, b.value) AS value
FROM wanted w
ASOF LEFT JOIN observed a ON w.series = a.series AND w.t >= a.t
ASOF LEFT JOIN observed b ON w.series = b.series AND w.t < b.t"""
