"""Naive DuckDB SQL reference implementations of some `fabgauge.llm.queries`, used in tests."""

from string import ascii_lowercase, ascii_uppercase


def _lower_ascii_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_TEXT_SQL = "coalesce(text, '')"
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS_SQL = rf"regexp_extract_all({_lower_ascii_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS raw_host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), urls AS (SELECT page_id, {_lower_ascii_sql("raw_host")} AS host, path FROM parts)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS ws FROM documents),
words AS (SELECT doc_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(ws) AS n_words, len(ws) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS_SQL} AS ws FROM benchmark),
item_places AS (
    SELECT item_id, ws, least(len(ws), 13) AS size,
        unnest(range(1, greatest(len(ws) - 11, 2))) AS place
    FROM items WHERE len(ws) > 0
), wanted AS (
    SELECT DISTINCT item_id, size, array_to_string(ws[place:place + size - 1], ' ') AS content
    FROM item_places
), texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS ws FROM documents),
words AS (SELECT doc_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
    SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS content
    FROM runs JOIN (SELECT DISTINCT size FROM wanted) ON size <= len(run)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM windows JOIN wanted USING (size, content)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(ws) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(ws), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
