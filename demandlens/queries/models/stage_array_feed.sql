SELECT source_job_id, snapshot_date, loaded_at, title, company_name, doc ->> 'slug' AS company_slug, categories,
       (low ->> '$')::DECIMAL(38, 9) AS min_salary, (high ->> '$')::DECIMAL(38, 9) AS max_salary,
       doc ->> 'location' AS location, doc ->> 'url' AS application_link, pub_date
FROM sightings WHERE feed = 'array'
