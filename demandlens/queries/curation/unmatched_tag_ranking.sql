SELECT *, row_number() OVER (ORDER BY postings DESC, tag) AS position
FROM (
    SELECT lower(tag) AS tag, count(DISTINCT (feed, source_job_id)) AS postings,
           count(DISTINCT (feed, source_job_id, snapshot_date)) AS sightings,
           min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM labelled WHERE keyword IS NULL GROUP BY ALL
)
