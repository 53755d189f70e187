WITH numbered AS (
    SELECT company, row_number() OVER listing > 1 AS is_repost,
           (max(last_seen) OVER listing - min(first_seen) OVER listing + 1)::INT AS days
    FROM postings JOIN clusters USING (feed, source_job_id) WHERE company IS NOT NULL
    WINDOW listing AS (PARTITION BY company, feed, cluster_feed, cluster_job_id)
)
SELECT company, count(*) AS postings, count(*) FILTER (is_repost) AS reposts, reposts / count(*) AS repost_share,
       max(days) FILTER (is_repost) AS longest_days
FROM numbered GROUP BY company HAVING reposts > 0
