"""DuckDB reference queries for the movie jobs, using default parameters and brute-force neighbour search."""

_NEAREST_CTE = """
scored AS (SELECT * FROM movies WHERE humor_score IS NOT NULL AND action_score IS NOT NULL),
searched AS (
    SELECT movie_id, (
        SELECT min({distance: sqrt((q.humor_score - t.humor_score) ** 2 + (q.action_score - t.action_score) ** 2),
                    neighbour_id: t.movie_id, neighbour_genre: t.genre}, 7)
        FROM scored t WHERE t.genre IS NOT NULL
    ) AS found
    FROM scored q WHERE genre IS NULL
),
nearest AS (
    SELECT movie_id, generate_subscripts(found, 1)::INT AS neighbour_rank, unnest(found, recursive := true)
    FROM searched
)"""

_COMPLETE = "complete AS (SELECT * FROM movies WHERE len(traits) = 5 AND list_count(traits) = 5)"

NEAREST_MOVIES = f"""
WITH {_NEAREST_CTE} SELECT movie_id, neighbour_rank, neighbour_id, neighbour_genre, distance FROM nearest"""

NEIGHBOUR_VOTES = f"""
WITH {_NEAREST_CTE}
SELECT movie_id, neighbour_genre AS predicted_genre, count(*)::INT AS votes FROM nearest GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, min(neighbour_rank)) = 1"""

NAIVE_BAYES_GENRES = f"""
WITH {_COMPLETE},
traits AS (SELECT movie_id, genre, unnest(traits) AS x, generate_subscripts(traits, 1) AS trait FROM complete),
fitted AS (
    SELECT genre, trait, avg(x) AS m, var_pop(x) AS v, count(*) / (SELECT count(genre) FROM complete) AS prior
    FROM traits WHERE genre IS NOT NULL GROUP BY genre, trait
    QUALIFY min(count(DISTINCT x)) OVER (PARTITION BY genre) > 1
),
scores AS (
    SELECT movie_id, f.genre, ln(min(prior)) + sum(-0.5 * ln(2 * pi() * v) - 0.5 * (x - m) ** 2 / v) AS log_score
    FROM traits t LEFT JOIN fitted f USING (trait) WHERE t.genre IS NULL GROUP BY movie_id, f.genre
)
SELECT DISTINCT ON (movie_id) movie_id, genre AS predicted_genre, log_score
FROM scores ORDER BY log_score DESC, genre"""


def _weighted_sum_sql(layer: int, unit: int, inputs: list[str]) -> str:
    return " + ".join(
        f"cos({layer + source * unit}) * {name}"
        for source, name in enumerate(inputs, start=1)
    )


_TRAITS = [f"traits[{index}]" for index in range(1, 6)]
_SECOND_LAYER = [
    f"(1 / (1 + exp(-({_weighted_sum_sql(2, unit, ['hidden_1', 'hidden_2'])}))))"
    for unit in (1, 2, 3)
]

FORWARD_PASS = f"""
WITH {_COMPLETE}
SELECT movie_id, 1 / (1 + exp(-({_weighted_sum_sql(1, 1, _TRAITS)}))) AS hidden_1,
       1 / (1 + exp(-({_weighted_sum_sql(1, 2, _TRAITS)}))) AS hidden_2,
       {_weighted_sum_sql(3, 1, _SECOND_LAYER)} AS prediction, (rating - prediction) ** 2 AS squared_error
FROM complete"""

DENSITY_GRADIENT = """
WITH grid AS (SELECT x_index, unnest(range(41))::INT AS y_index FROM (SELECT unnest(range(51))::INT AS x_index)),
density AS (
    SELECT x_index, y_index, count(movie_id) AS z
    FROM grid LEFT JOIN movies ON x_index = floor(5 * humor_score) AND y_index = floor(4 * action_score) GROUP BY ALL
)
SELECT x_index, y_index, 0.2e0 * x_index AS x, 0.25e0 * y_index AS y, z,
       (lead(z, 1, z) OVER along_x - lag(z, 1, z) OVER along_x) / if(x_index IN (0, 50), 0.2e0, 0.4e0) AS dz_dx,
       (lead(z, 1, z) OVER along_y - lag(z, 1, z) OVER along_y) / if(y_index IN (0, 40), 0.25e0, 0.5e0) AS dz_dy
FROM density
WINDOW along_x AS (PARTITION BY y_index ORDER BY x_index), along_y AS (PARTITION BY x_index ORDER BY y_index)"""
