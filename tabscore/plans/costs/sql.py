"""DuckDB SQL equivalents of the cost jobs."""

CELLS_CTE = """
cells AS (
    SELECT *, replace(column_name, 'col_', '')::INT AS item,
           coalesce(price, median(price) OVER (PARTITION BY column_name)) AS filled
    FROM cost_of_living UNPIVOT INCLUDE NULLS (price FOR column_name IN (COLUMNS('^col_')))
)"""

INDICES_CTE = f"""{CELLS_CTE},
indices AS (
    SELECT cost_id, country, state, city,
           avg(filled) FILTER (item IN (1, 2, 3, 14, 15)) AS cost_basic,
           avg(filled) FILTER (item BETWEEN 16 AND 20) AS cost_housing,
           avg(filled) FILTER (item BETWEEN 4 AND 6) AS cost_transport,
           avg(filled) FILTER (item BETWEEN 7 AND 10) AS cost_food,
           avg(filled) FILTER (item BETWEEN 21 AND 24) AS cost_entertainment,
           list_avg([cost_basic, cost_housing, cost_transport, cost_food, cost_entertainment]) AS cost_overall,
           stddev_samp(filled) FILTER (item <= 20) AS cost_std,
           max(filled) FILTER (item <= 20) AS cost_max, min(filled) FILTER (item <= 20) AS cost_min,
           cost_max - cost_min AS cost_range, median(filled) AS col_index
    FROM cells GROUP BY cost_id, country, state, city
)"""

COLUMN_PROFILE = f"""
WITH {CELLS_CTE}
SELECT column_name, count(price) AS value_count, count(*) - count(price) AS null_count, min(price) AS min_value,
       max(price) AS max_value, avg(price) AS mean_value, median(price) AS median_value,
       stddev_pop(price) AS std_population, stddev_samp(price) AS std_sample
FROM cells GROUP BY column_name"""

AREA_MEDIANS = f"""
WITH {CELLS_CTE}
SELECT 'state' AS level, country, state, column_name, count(price) AS value_count, median(price) AS median_value
FROM cells WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state, column_name
UNION ALL
SELECT 'country', country, NULL, column_name, count(price), median(price)
FROM cells WHERE country IS NOT NULL GROUP BY country, column_name"""

_FILLED_COLUMNS = ", ".join(
    f"max(filled) FILTER (item = {item}) AS col_{item}" for item in range(1, 25)
)

IMPUTED_PRICES = f"""
WITH {CELLS_CTE}
SELECT cost_id, {_FILLED_COLUMNS}, (count(filled) - count(price))::INT AS filled_count FROM cells GROUP BY cost_id"""

COST_INDICES = (
    f"WITH {INDICES_CTE} SELECT * EXCLUDE (country, state, city) FROM indices"
)
