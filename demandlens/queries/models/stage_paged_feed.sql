SELECT source_job_id, snapshot_date, loaded_at, title, company_name,
       doc ->> 'company_slug' AS company_slug, doc ->> 'employment_type' AS employment_type,
       doc ->> 'salary_period' AS salary_period,
       (low ->> '$')::DECIMAL(38, 9) AS min_salary, (high ->> '$')::DECIMAL(38, 9) AS max_salary,
       doc ->> 'currency' AS currency, categories,
       if(json_type(doc, 'seniority') = 'ARRAY', doc ->> '$.seniority[*]', NULL) AS seniority,
       if(json_type(doc, 'location_restrictions') = 'ARRAY', doc ->> '$.location_restrictions[*]', NULL)
           AS location_restrictions,
       doc ->> 'excerpt' AS excerpt, apply_link AS application_link, pub_date
FROM sightings WHERE feed = 'paged'
