SELECT feed, source, snapshot_date, count(*) AS row_count, count(DISTINCT run_id) AS runs,
       max(loaded_at) AS last_loaded_at
FROM history GROUP BY ALL
