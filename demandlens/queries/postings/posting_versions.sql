WITH marked AS (
    SELECT *, (title, min_salary, max_salary, tags) IS DISTINCT FROM
              lag((title, min_salary, max_salary, tags)) OVER (PARTITION BY feed, source_job_id ORDER BY snapshot_date)
              AS starts
    FROM sightings
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY feed, source_job_id ORDER BY snapshot_date))::INT AS version
    FROM marked
)
SELECT feed, source_job_id, version, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY feed, source_job_id ORDER BY version) AS valid_to,
       count(*)::INT AS sightings, title, min_salary, max_salary, tags
FROM numbered GROUP BY feed, source_job_id, version, title, min_salary, max_salary, tags
