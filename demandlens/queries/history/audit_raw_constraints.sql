WITH scoped AS (
    SELECT unnest(['stored', 'appended']) AS scope, * FROM history
    UNION ALL BY NAME
    SELECT 'appended' AS scope, *, received_at AS loaded_at FROM load_batches
),
failed AS (
    SELECT feed, scope, unnest([
        if(source IS NULL, 'source', NULL), if(source_job_id IS NULL, 'source_job_id', NULL),
        if(snapshot_date IS NULL, 'snapshot_date', NULL), if(loaded_at IS NULL, 'loaded_at', NULL),
        if(payload IS NULL, 'payload', NULL)]) AS check_name, 1 AS failure
    FROM scoped
    UNION ALL
    SELECT feed, scope, 'unique_key', 1 FROM scoped WHERE source_job_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY feed, scope, source_job_id, snapshot_date HAVING count(*) > 1
),
checks AS (
    FROM feeds, (SELECT unnest(['stored', 'appended']) AS scope),
    (SELECT unnest(['source', 'source_job_id', 'snapshot_date', 'loaded_at', 'payload', 'unique_key']) AS check_name)
)
SELECT feed, scope, check_name, count(failure) AS failures, count(failure) = 0 AS passed
FROM checks LEFT JOIN failed USING (feed, scope, check_name) GROUP BY ALL
