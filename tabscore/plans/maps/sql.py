"""DuckDB reference queries for the map jobs, using default parameters and brute-force spatial search."""

_DOCUMENTS_CTE = "documents AS (SELECT file_id, kind, CASE WHEN json_valid(body) THEN body END AS body FROM map_files)"

_FEATURES_CTE = """
listed AS (
    SELECT file_id, kind, unnest(items) AS feature, generate_subscripts(items, 1)::INT AS feature_no
    FROM (SELECT *, json_extract(body, '$.features[*]') AS items FROM documents WHERE kind IN ('regions', 'airports'))
),
features AS (
    SELECT file_id, feature_no, feature ->> '$.properties.name' AS name, feature ->> '$.properties.state' AS state,
           feature ->> '$.geometry.type' AS geometry_type,
           CASE geometry_type WHEN 'Point' THEN 1
                WHEN 'Polygon' THEN len(json_extract(feature, '$.geometry.coordinates[*][*]'))
                WHEN 'MultiPolygon' THEN len(json_extract(feature, '$.geometry.coordinates[*][*][*]'))
                ELSE 0 END::INT AS vertex_count,
           if(geometry_type = 'Point', feature ->> '$.geometry.coordinates[0]', NULL)::DOUBLE AS longitude,
           if(geometry_type = 'Point', feature ->> '$.geometry.coordinates[1]', NULL)::DOUBLE AS latitude,
           kind
    FROM listed
),
airports AS (SELECT * FROM features WHERE kind = 'airports' AND geometry_type = 'Point')"""

_SERIES_CTE = """
records AS (
    SELECT file_id, unnest(items) AS record, generate_subscripts(items, 1)::INT AS record_no
    FROM (SELECT *, json_extract(body, '$[*]') AS items FROM documents WHERE kind = 'indicators')
),
kept AS (
    SELECT file_id, record_no, record ->> 'name' AS name, indicator, (record -> indicator)::DOUBLE[][] AS pairs
    FROM (SELECT *, unnest(['income', 'lifeExpectancy', 'population']) AS indicator FROM records)
    QUALIFY min(coalesce(len(pairs), 0)) OVER (PARTITION BY file_id, record_no) > 4
),
observed AS (
    SELECT file_id, record_no, indicator, pair[1] AS year, arg_max(pair[2], place) AS value
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM kept)
    WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL GROUP BY ALL
),
wanted AS (SELECT file_id, record_no, name, indicator, unnest(range(1800, 2009))::DOUBLE AS year FROM kept),
series AS (
    SELECT w.file_id, w.record_no, w.name, w.indicator, w.year::INT AS year,
           coalesce(a.value + (b.value - a.value) * (w.year - a.year) / (b.year - a.year), a.value, b.value) AS value
    FROM wanted w
    ASOF LEFT JOIN observed a
        ON w.file_id = a.file_id AND w.record_no = a.record_no AND w.indicator = a.indicator AND w.year >= a.year
    ASOF LEFT JOIN observed b
        ON w.file_id = b.file_id AND w.record_no = b.record_no AND w.indicator = b.indicator AND w.year < b.year
)"""

_DISTANCE = "sqrt((a.longitude - b.longitude) ** 2 + (a.latitude - b.latitude) ** 2)"

YEARLY_SERIES = f"""
WITH {_DOCUMENTS_CTE}, {_SERIES_CTE}
SELECT file_id, record_no, make_date(year, 12, 31) AS year_end, name,
       max(value) FILTER (indicator = 'income') AS income,
       max(value) FILTER (indicator = 'lifeExpectancy') AS life_expectancy,
       max(value) FILTER (indicator = 'population') AS population
FROM series GROUP BY ALL"""

REGION_INCOME = f"""
WITH {_DOCUMENTS_CTE}, {_SERIES_CTE}, {_FEATURES_CTE},
first_of_name AS (
    SELECT * FROM series WHERE indicator = 'income'
    QUALIFY rank() OVER (PARTITION BY name ORDER BY file_id, record_no) = 1
)
SELECT f.file_id, feature_no, year, name, value
FROM features f JOIN first_of_name USING (name) WHERE kind = 'regions'"""

MAP_FEATURES = (
    f"WITH {_DOCUMENTS_CTE}, {_FEATURES_CTE} SELECT * EXCLUDE (kind) FROM features"
)

FEATURE_POSITIONS = f"""
WITH {_DOCUMENTS_CTE}, {_FEATURES_CTE},
shapes AS (
    SELECT file_id, feature_no, feature -> '$.geometry.coordinates' AS given,
           (CASE geometry_type WHEN 'Point' THEN '[[[' || given || ']]]' WHEN 'Polygon' THEN '[' || given || ']'
                               ELSE given::VARCHAR END)::JSON::DOUBLE[][][][] AS shape
    FROM listed JOIN features USING (file_id, feature_no)
),
polygons AS (SELECT file_id, feature_no, unnest(shape) AS polygon, generate_subscripts(shape, 1) AS p FROM shapes),
rings AS (SELECT * EXCLUDE (polygon), unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS r FROM polygons),
positions AS (SELECT * EXCLUDE (ring), unnest(ring) AS spot, generate_subscripts(ring, 1) AS v FROM rings)
SELECT file_id, feature_no, coalesce(p, 0)::INT AS polygon_no, coalesce(r, 0)::INT AS ring_no,
       coalesce(v, 0)::INT AS vertex_no, name, state, geometry_type, spot[1] AS longitude, spot[2] AS latitude
FROM features LEFT JOIN positions USING (file_id, feature_no)"""

STATE_CENTROIDS = f"""
WITH {_DOCUMENTS_CTE}, {_FEATURES_CTE}
SELECT state, count(*) AS airports, avg(longitude) AS longitude, avg(latitude) AS latitude
FROM airports GROUP BY state"""

NEARBY_AIRPORTS = f"""
WITH {_DOCUMENTS_CTE}, {_FEATURES_CTE}
SELECT a.file_id, a.feature_no, b.file_id AS other_file_id, b.feature_no AS other_feature_no, {_DISTANCE} AS distance
FROM airports a JOIN airports b ON b.longitude BETWEEN a.longitude - 0.1 AND a.longitude + 0.1
WHERE abs(a.longitude - b.longitude) <= 0.08 AND abs(a.latitude - b.latitude) <= 0.08
  AND (a.file_id, a.feature_no) <> (b.file_id, b.feature_no)"""

CLOSEST_AIRPORTS = f"""
WITH {_DOCUMENTS_CTE}, {_FEATURES_CTE}
SELECT DISTINCT ON (state) state, a.file_id AS first_file_id, a.feature_no AS first_feature_no,
       b.file_id AS second_file_id, b.feature_no AS second_feature_no, {_DISTANCE} AS distance
FROM airports a JOIN airports b USING (state) WHERE (a.file_id, a.feature_no) < (b.file_id, b.feature_no)
ORDER BY distance, first_file_id, first_feature_no, second_file_id, second_feature_no"""
