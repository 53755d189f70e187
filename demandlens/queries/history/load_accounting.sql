SELECT feed, run_id, day AS snapshot_date, count(*) FILTER (is_insert) AS inserted,
       count(*) FILTER (NOT is_insert) AS updated, count(*) AS total
FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, source_job_id, day ORDER BY received_at, record_id) = 1
        AND NOT EXISTS (
            FROM history h WHERE h.feed = l.feed AND h.source_job_id = l.source_job_id AND h.snapshot_date = l.day
        ) AS is_insert
    FROM loads l
)
GROUP BY feed, run_id, day
