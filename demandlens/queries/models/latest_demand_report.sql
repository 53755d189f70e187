WITH latest AS (SELECT * FROM demand QUALIFY rank() OVER (ORDER BY snapshot_date DESC) = 1),
named AS (SELECT * FROM latest WHERE technology <> 'other'),
totals AS (
    SELECT (SELECT count(*) FROM named) AS technologies,
           (SELECT coalesce(sum(job_count), 0)::BIGINT FROM latest) AS mentions,
           (SELECT coalesce(sum(job_count), 0)::BIGINT FROM named) AS classified
)
SELECT 'top' AS section, (row_number() OVER (ORDER BY job_count DESC, technology, tech_group))::INT AS position,
       technology AS label, tech_group, job_count AS value
FROM named QUALIFY position <= 20
UNION ALL
SELECT 'group', (row_number() OVER (ORDER BY sum(job_count) DESC, tech_group))::INT, tech_group, NULL,
       sum(job_count)::BIGINT
FROM named GROUP BY tech_group
UNION ALL SELECT 'kpi', 1, 'technologies', NULL, technologies FROM totals
UNION ALL SELECT 'kpi', 2, 'mentions', NULL, mentions FROM totals
UNION ALL
SELECT 'kpi', 3, 'other_percent', NULL, round_even(100 * (mentions - classified) / greatest(mentions, 1), 0)::BIGINT
FROM totals
UNION ALL SELECT 'coverage', 1, 'classified', NULL, classified FROM totals
UNION ALL SELECT 'coverage', 2, 'unclassified', NULL, mentions - classified FROM totals
