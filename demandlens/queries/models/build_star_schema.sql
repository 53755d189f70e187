-- All columns but the keys, whose values are open.
WITH lists AS (
    SELECT feed, source_job_id, snapshot_date, list(technology ORDER BY technology) AS technologies
    FROM sighted_technologies GROUP BY ALL
)
SELECT feed, source_job_id, snapshot_date, week_start, source, name AS source_name, company,
       coalesce(technologies, []) AS technologies, currency, salary_period, pay
FROM sightings JOIN history USING (feed, source_job_id, snapshot_date)
LEFT JOIN lists USING (feed, source_job_id, snapshot_date)
LEFT JOIN feed_sources USING (source)
