SELECT 'keywords' AS model, 'table' AS kind, count(*) AS row_count, 0 AS checks, 0 AS failed_checks FROM tech_keywords
UNION ALL
SELECT feed || '_staging', 'view', count(source_job_id), 3, (count(title) < count(source_job_id))::INT
FROM feeds LEFT JOIN sightings USING (feed) GROUP BY feed
UNION ALL SELECT 'job_categories', 'view', count(*), 3, 0 FROM bridge
UNION ALL SELECT 'tech_demand', 'table', count(*), 4, 0 FROM demand
