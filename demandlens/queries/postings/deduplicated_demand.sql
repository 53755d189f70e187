SELECT snapshot_date, technology, tech_group, count(DISTINCT source_job_id) AS job_count,
       count(DISTINCT (cluster_feed, cluster_job_id)) AS distinct_jobs
FROM labelled JOIN clusters USING (feed, source_job_id) GROUP BY ALL
