SELECT feed, source_job_id, record_id, received_at, day AS first_day,
       json_extract_string(try_cast(payload AS JSON), if(feed = 'paged', '$.title', '$.position')) AS title,
       json_extract_string(try_cast(payload AS JSON), if(feed = 'paged', '$.company_name', '$.company')) AS company_name
FROM loads ANTI JOIN history USING (feed, source_job_id)
QUALIFY row_number() OVER (PARTITION BY feed, source_job_id ORDER BY received_at, record_id) = 1
