SELECT feed, snapshot_date, count(*) AS row_count, count(*) - count(run_id) AS null_run_ids,
       sum(strlen(payload))::BIGINT AS payload_bytes, max(loaded_at) AS last_loaded_at
FROM history GROUP BY ALL
