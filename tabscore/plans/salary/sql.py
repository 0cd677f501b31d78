"""DuckDB SQL reference queries for the salary feature jobs."""

from tabscore.plans.costs.sql import CELLS_CTE, INDICES_CTE

_TRAIN_CTE = "train AS (SELECT * FROM salary_train WHERE salary_average IS NOT NULL)"

_ALL_ROWS_CTE = f"""{_TRAIN_CTE},
all_rows AS (
    SELECT 'train' AS split, id, country, state, city, role FROM train
    UNION ALL SELECT 'test', id, country, state, city, role FROM salary_test
)"""

_SHARES_CTE = """
shares AS (
    SELECT column_name, value, count(*) AS row_count, count(*) / (SELECT count(*) FROM train) AS share
    FROM train UNPIVOT (value FOR column_name IN (country, state, city, role)) GROUP BY column_name, value
)"""

_LOCATION_JOIN_CONDITION = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM p.{name}" for name in ("country", "state", "city")
)


def _frequency_sql(column: str) -> str:
    share_query = f"SELECT share FROM shares WHERE column_name = '{column}' AND value = r.{column}"
    return f"coalesce(({share_query}), (SELECT median(share) FROM shares WHERE column_name = '{column}')) AS {column}_freq"


def _impute_median_sql(measure: str) -> str:
    return f"coalesce(p.{measure}, median(p.{measure}) FILTER (split = 'train') OVER ()) AS {measure}"


CSV_ROUND_TRIP = """
SELECT id, nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city,
       nullif(role, '') AS role, salary_average
FROM salary_train"""

VALUE_COUNTS = f"""
WITH {_TRAIN_CTE}, {_SHARES_CTE} SELECT *, count(*) OVER (PARTITION BY column_name) AS distinct_values FROM shares"""

GROUP_STATS = f"""
WITH {_TRAIN_CTE}
SELECT country, role, count(*) AS row_count, count(DISTINCT city) AS cities, min(salary_average) AS min_salary,
       max(salary_average) AS max_salary, avg(salary_average) AS mean_salary, median(salary_average) AS median_salary,
       stddev_pop(salary_average) AS std_population, stddev_samp(salary_average) AS std_sample
FROM train GROUP BY country, role"""

CITY_COSTS = f"""
WITH {_TRAIN_CTE}
SELECT id, cost_id, role, salary_average, list_avg([col_1, col_2, col_3, col_14, col_15]) AS cost_basic
FROM train r LEFT JOIN cost_of_living p ON {_LOCATION_JOIN_CONDITION}"""

_PRICE_PIVOT_COLUMNS = ", ".join(
    f"max(typical) FILTER (item = {item}) AS col_{item}" for item in range(1, 11)
)

STATE_COSTS = f"""
WITH {_ALL_ROWS_CTE}, {CELLS_CTE},
medians AS (
    SELECT country, state, item, coalesce(median(price), median(median(price)) OVER (PARTITION BY item)) AS typical
    FROM cells WHERE country IS NOT NULL AND state IS NOT NULL GROUP BY country, state, item
)
SELECT split, id, {_PRICE_PIVOT_COLUMNS} FROM all_rows LEFT JOIN medians USING (country, state) GROUP BY split, id"""

FALLBACK_COSTS = f"""
WITH {_ALL_ROWS_CTE}, {INDICES_CTE},
states AS (SELECT country, state, median(col_index) AS typical, 'state' AS level FROM indices GROUP BY 1, 2),
countries AS (SELECT country, median(col_index) AS typical, 'country' AS level FROM indices GROUP BY 1)
SELECT split, id, coalesce(s.typical, c.typical, (SELECT median(col_index) FROM indices)) AS col_index,
       coalesce(s.level, c.level, 'global') AS source
FROM all_rows LEFT JOIN states s USING (country, state) LEFT JOIN countries c USING (country)"""

COUNTRY_ROLE_FEATURES = f"""
WITH {_ALL_ROWS_CTE}
SELECT split, id, coalesce(m.gdp_ppp, 35000) AS gdp_ppp, coalesce(m.tech_score, 5) AS tech_score,
       coalesce(m.gdp_ppp, 35000) * coalesce(m.tech_score, 5) AS wealth_index,
       CASE WHEN role IN ('accountant', 'budget-finance-analyst', 'treasury-analyst', 'payroll-specialist')
                 THEN 'Finance'
            WHEN role IN ('procurement-specialist', 'supply-chain-specialist') THEN 'Operations'
            WHEN role = 'specialist-human-resources' THEN 'HR'
            WHEN role = 'marketing-specialist' THEN 'Marketing'
            WHEN role = 'automation-analyst' THEN 'Tech' ELSE 'Other' END AS department,
       coalesce(n, 10) AS role_count
FROM all_rows LEFT JOIN country_macro m USING (country)
LEFT JOIN (SELECT role, count(*) AS n FROM train GROUP BY role) USING (role)"""

FREQUENCIES = f"""
WITH {_ALL_ROWS_CTE}, {_SHARES_CTE}
SELECT split, id, {", ".join(map(_frequency_sql, ["country", "state", "city", "role"]))} FROM all_rows r"""

INDICATORS = f"""
WITH {_ALL_ROWS_CTE},
cells AS (SELECT * FROM all_rows UNPIVOT INCLUDE NULLS (category FOR column_name IN (country, state, role))),
slots AS (
    SELECT column_name, category, count(*) OVER ()::INT AS width, row_number() OVER (
        ORDER BY list_position(['country', 'state', 'role'], column_name), category NULLS LAST
    )::INT - 1 AS slot
    FROM cells WHERE split = 'train' GROUP BY column_name, category
)
SELECT id, slot, c.column_name, c.category, width
FROM cells c JOIN slots s ON c.column_name = s.column_name AND c.category IS NOT DISTINCT FROM s.category
WHERE split = 'test'"""

_BASELINE_CTES = f"""{_ALL_ROWS_CTE}, {_SHARES_CTE}, {CELLS_CTE},
places AS (
    SELECT country, state, city, avg(filled) FILTER (item <= 10) AS cost_overall,
           avg(filled) FILTER (item IN (1, 2, 3, 14, 15)) AS cost_basic
    FROM cells GROUP BY country, state, city
),
joined AS (
    SELECT split, id, {_impute_median_sql("cost_overall")}, {_impute_median_sql("cost_basic")},
           {_frequency_sql("role")}, split = 'train' AND role IS NULL AS lacks, split = 'train' AND NOT lacks AS has
    FROM all_rows r LEFT JOIN places p ON {_LOCATION_JOIN_CONDITION}
),
baseline AS (
    SELECT split, id, cost_overall, cost_basic,
           if(lacks, median(j.role_freq) FILTER (has) OVER (), j.role_freq) AS role_freq,
           if(lacks, median(cost_overall * j.role_freq) FILTER (has) OVER (), cost_overall * j.role_freq)
               AS cost_role_interaction
    FROM joined j
)"""

BASELINE_FEATURES = f"WITH {_BASELINE_CTES} SELECT * FROM baseline"

_STANDARDISED_COLUMNS = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}"""
    for name in ("cost_overall", "cost_basic", "role_freq", "cost_role_interaction")
)

STANDARDISED_FEATURES = (
    f"WITH {_BASELINE_CTES} SELECT split, id, {_STANDARDISED_COLUMNS} FROM baseline"
)

_COMPACT_COST_COLUMNS = ["cost_basic", "cost_housing", "cost_transport", "cost_overall"]

COMPACT_FEATURES = f"""
WITH {_ALL_ROWS_CTE}, {_SHARES_CTE}, {CELLS_CTE},
places AS (
    SELECT country, state, city, avg(filled) FILTER (item <= 3) AS cost_basic,
           avg(filled) FILTER (item IN (14, 15, 16)) AS cost_housing,
           avg(filled) FILTER (item IN (4, 5)) AS cost_transport,
           list_avg([cost_basic, cost_housing, cost_transport]) AS cost_overall
    FROM cells GROUP BY country, state, city
),
joined AS (
    SELECT split, id, {", ".join(map(_impute_median_sql, _COMPACT_COST_COLUMNS))},
           {", ".join(map(_frequency_sql, ["role", "country", "state"]))}
    FROM all_rows r LEFT JOIN places p ON {_LOCATION_JOIN_CONDITION}
)
SELECT split, id, {", ".join(_COMPACT_COST_COLUMNS)}, role_freq, role_freq * cost_overall AS cost_role_interaction,
       role_freq * cost_housing AS cost_housing_role,
       CASE WHEN cost_overall > -1 THEN ln(1 + cost_overall) END AS log_cost_overall,
       CASE WHEN cost_basic >= 0 THEN sqrt(cost_basic) END AS sqrt_cost_basic, country_freq, state_freq
FROM joined"""

_COST_FEATURE_COLUMNS = [
    f"cost_{name}"
    for name in (
        "basic",
        "housing",
        "transport",
        "food",
        "entertainment",
        "overall",
        "std",
        "max",
        "min",
        "range",
    )
]

ENGINEERED_FEATURES = f"""
WITH {_ALL_ROWS_CTE}, {_SHARES_CTE}, {INDICES_CTE},
places AS (
    SELECT country, state, city, {", ".join(f"avg({name}) AS {name}" for name in _COST_FEATURE_COLUMNS)} FROM indices GROUP BY ALL
),
joined AS (
    SELECT split, id, {", ".join(map(_impute_median_sql, _COST_FEATURE_COLUMNS))},
           {", ".join(map(_frequency_sql, ["role", "country", "state"]))}
    FROM all_rows r LEFT JOIN places p ON {_LOCATION_JOIN_CONDITION}
)
SELECT split, id, {", ".join(_COST_FEATURE_COLUMNS)}, role_freq, role_freq * cost_overall AS cost_role_interaction,
       role_freq * cost_housing AS cost_housing_role, role_freq * cost_transport AS cost_transport_role,
       CASE WHEN cost_overall > -1 THEN ln(1 + cost_overall) END AS log_cost_overall,
       CASE WHEN cost_housing > -1 THEN ln(1 + cost_housing) END AS log_cost_housing,
       CASE WHEN cost_basic >= 0 THEN sqrt(cost_basic) END AS sqrt_cost_basic, country_freq, state_freq
FROM joined"""
