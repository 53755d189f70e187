WITH jobs AS (
    SELECT technology, min(first_seen) FILTER (feed = 'paged') AS on_paged,
           min(first_seen) FILTER (feed = 'array') AS on_array
    FROM posting_technologies JOIN clusters USING (feed, source_job_id)
    GROUP BY technology, cluster_feed, cluster_job_id
)
SELECT technology, count(*) AS jobs, count(*) FILTER (on_array IS NULL) AS paged_only,
       count(*) FILTER (on_paged IS NULL) AS array_only, count(on_paged - on_array) AS shared,
       count(*) FILTER (on_paged < on_array) AS paged_first, count(*) FILTER (on_array < on_paged) AS array_first,
       (count(on_paged) + 1) * (count(on_array) + 1) / (shared + 1) - 1 AS estimated_jobs
FROM jobs GROUP BY technology
