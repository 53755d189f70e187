SELECT week_start, ['technology', 'group', NULL, 'total'][grouping(l.tech_group, l.technology) + 1] AS level,
       coalesce(l.tech_group, 'all') AS tech_group, coalesce(l.technology, 'all') AS technology,
       count(DISTINCT source_job_id) AS job_count
FROM labelled l GROUP BY week_start, ROLLUP (l.tech_group, l.technology)
