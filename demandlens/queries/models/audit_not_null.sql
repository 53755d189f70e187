WITH cells AS (
    SELECT feed || '_staging' AS model, unnest(['source_job_id', 'snapshot_date', 'title']) AS column_name,
           unnest([source_job_id IS NULL, snapshot_date IS NULL, title IS NULL]) AS is_null
    FROM sightings
    UNION ALL
    SELECT 'job_categories', unnest(['source_job_id', 'snapshot_date', 'category']),
           unnest([source_job_id IS NULL, snapshot_date IS NULL, category IS NULL])
    FROM bridge
    UNION ALL
    SELECT 'tech_demand', unnest(['snapshot_date', 'technology', 'tech_group', 'job_count']),
           unnest([snapshot_date IS NULL, technology IS NULL, tech_group IS NULL, job_count IS NULL])
    FROM demand
),
checks AS (
    SELECT feed || '_staging' AS model, unnest(['source_job_id', 'snapshot_date', 'title']) AS column_name FROM feeds
    UNION ALL SELECT 'job_categories', unnest(['source_job_id', 'snapshot_date', 'category'])
    UNION ALL SELECT 'tech_demand', unnest(['snapshot_date', 'technology', 'tech_group', 'job_count'])
)
SELECT model, column_name, count(is_null) AS rows_checked, count(*) FILTER (is_null) AS failures, failures = 0 AS passed
FROM checks LEFT JOIN cells USING (model, column_name) GROUP BY model, column_name
