WITH escaped AS (
    SELECT lower(tag) AS tag, regexp_replace(lower(tag), '[^\p{L}\p{Nd}]', '', 'g') AS a,
           count(DISTINCT (feed, source_job_id)) AS postings
    FROM labelled WHERE keyword IS NULL GROUP BY ALL
),
reasons AS (
    SELECT tag, technology, postings, CASE
        WHEN tag = lower(technology) THEN 'name'
        WHEN length(b) >= 4 AND contains(a, b) THEN 'separator'
        WHEN length(b) >= 5 AND abs(length(a) - length(b)) <= 1 AND len([
            i FOR i IN range(length(b) + 1) IF left(a, i) = left(b, i)
            AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])]) > 0 THEN 'typo'
    END AS reason
    FROM escaped, (SELECT *, regexp_replace(lower(keyword), '[^\p{L}\p{Nd}]', '', 'g') AS b FROM entries)
)
SELECT tag, technology, min(reason) AS reason, postings FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
