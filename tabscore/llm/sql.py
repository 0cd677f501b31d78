"""Equivalent DuckDB queries for the corpus reports that can be expressed in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
WITH
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
),
item_windows AS (
    SELECT item, width, unnest(generate_series(1, len(words) - width + 1)) AS item_place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
doc_windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON len(words) >= width
),
hits AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (phrase) FROM doc_windows JOIN item_windows USING (phrase)),
chained AS (
    SELECT *, place - item_place AS shift,
           place - row_number() OVER (PARTITION BY doc_id, item, place - item_place ORDER BY place) AS chain
    FROM hits
),
matches AS (
    SELECT doc_id, item, range(min(place), max(place + width)) AS places
    FROM chained GROUP BY doc_id, item, shift, chain
),
found AS (
    SELECT doc_id, list_unique(flatten(list(places))) AS words_hit, list_sort(list(DISTINCT item)) AS quoted,
           max(len(places)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0)::BIGINT AS n_hit, coalesce(len(quoted), 0) AS n_items,
       sha256(coalesce(array_to_string(quoted, ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(longest, 0)::INT AS longest_match
FROM docs LEFT JOIN found USING (doc_id)"""

BEST_MATCHES = f"""
WITH
counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents) GROUP BY ALL
),
lengths AS MATERIALIZED (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
),
asked AS (
    SELECT item, item_id, unnest({_ALPHANUMERIC_WORDS}) AS term
    FROM (SELECT *, row_number() OVER () AS item FROM benchmark)
),
scores AS (
    SELECT item, item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
