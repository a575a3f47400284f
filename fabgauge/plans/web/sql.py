"""DuckDB reference queries for the jobs that process API responses."""

from fabgauge.plans.sql import trimmed

API_RESPONSES = """(
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body_json) THEN body_json END AS body
    FROM api_responses
)"""

SEARCH_ARTICLES_SQL = f"""
SELECT response_id, result_no, query_text, result ->> 'url' AS page_url,
    coalesce(result ->> 'title', '无标题') AS title, coalesce(result ->> 'content', '') AS snippet,
    coalesce(result ->> 'published_date', '不明') AS published_date
FROM (
    SELECT *, unnest(json_extract(body, '$.results[*]')) AS result,
        CAST(generate_subscripts(json_extract(body, '$.results[*]'), 1) AS INTEGER) AS result_no
    FROM {API_RESPONSES} WHERE call_kind = 'search'
) WHERE page_url <> ''
"""

NEWS_REPORTS_SQL = f"""
WITH attempts AS (
    SELECT request_id, response_id, coalesce(
        body ->> '$.choices[0].message.content', body ->> '$.candidates[0].content.parts[0].text'
    ) AS reply,
    row_number() OVER (PARTITION BY request_id ORDER BY attempt_no, response_id) AS place
    FROM {API_RESPONSES} WHERE call_kind = 'completion'
), choices AS (
    SELECT request_id, CAST(count(*) AS INTEGER) AS attempt_count, coalesce(
        min(place) FILTER (reply ILIKE '%<html>%'), max(place) FILTER (reply IS NOT NULL)
    ) AS place
    FROM attempts GROUP BY request_id
)
SELECT request_id, attempt_count, reply IS NULL AS failed, response_id,
    {trimmed("replace(replace(reply, '```html', ''), '```', '')")} AS report_html
FROM choices LEFT JOIN (SELECT * FROM attempts WHERE reply <> '') USING (request_id, place)
"""
