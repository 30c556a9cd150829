"""Brute-force DuckDB reference queries for the corpus jobs, intended for small tables."""

_ASCII_LOWER_SQL = "translate(ifnull({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x20\x09-\x0D]+')"
)
_WORD_POSITIONS_SQL = (
    "(SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM docs)"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
known AS (
    SELECT item, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - width + 2)])
            AS passage
    FROM items WHERE len(words) > 0),
scanned AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM {_WORD_POSITIONS_SQL}, (SELECT DISTINCT width FROM known)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM scanned JOIN known USING (passage))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(ifnull(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, ifnull(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM {_WORD_POSITIONS_SQL}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
held AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
