SELECT snapshot_date, technology, tech_group, count(DISTINCT source_job_id) AS job_count,
       count(DISTINCT source_job_id) FILTER (expiry_date IS NULL OR expiry_date >= snapshot_date::TIMESTAMPTZ)
           AS unexpired_count,
       count(DISTINCT source_job_id) FILTER (pub_date::DATE BETWEEN snapshot_date - 6 AND snapshot_date) AS fresh_count
FROM labelled JOIN sightings USING (feed, source_job_id, snapshot_date)
GROUP BY ALL
