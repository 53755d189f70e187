SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS records,
       count(DISTINCT source_job_id) AS postings,
       count(*) FILTER (snapshot_date < received_at::DATE) AS backfill_records
FROM loads GROUP BY ALL
