WITH hits AS (
    SELECT DISTINCT keyword, lower(tag) AS text, (feed, source_job_id) AS posting
    FROM labelled WHERE keyword IS NOT NULL
),
placed AS (
    SELECT *, len([
        i FOR i IN range(1, length(text) + 1)
        IF substr(text, i, length(keyword)) = lower(keyword)
        AND NOT regexp_matches(substr(' ' || text, i, 1) || substr(text, i + length(keyword), 1), '[\p{L}\p{Nd}]')
    ]) > 0 AS alone
    FROM hits
)
SELECT technology, keyword, tech_group, count(DISTINCT text) AS matched_tags, count(DISTINCT posting) AS postings,
       count(DISTINCT posting) - count(DISTINCT posting) FILTER (alone) AS embedded_postings
FROM entries LEFT JOIN placed USING (keyword) GROUP BY ALL
