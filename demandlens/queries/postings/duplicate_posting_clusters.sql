SELECT *, count(*) OVER (PARTITION BY cluster_feed, cluster_job_id) AS cluster_size FROM clusters
