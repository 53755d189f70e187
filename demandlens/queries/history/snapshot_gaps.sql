WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM history
),
counted AS (
    SELECT feed, snapshot_date, count(source_job_id) AS row_count,
           count(*) FILTER (loaded_at::DATE > snapshot_date) AS late_rows
    FROM (FROM feeds, days) LEFT JOIN history USING (feed, snapshot_date) GROUP BY ALL
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN late_rows = row_count THEN 'late' ELSE 'ok' END AS status,
       (SELECT min(c.snapshot_date - h.snapshot_date)::INT FROM history h
        WHERE h.feed = c.feed AND h.snapshot_date <= c.snapshot_date) AS stale_days
FROM counted c
