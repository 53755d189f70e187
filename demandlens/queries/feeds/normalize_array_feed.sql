SELECT response_id, record_position,
       fields ->> 'guid' AS guid,
       fields ->> 'slug' AS slug,
       fields ->> 'position' AS position,
       fields ->> 'company' AS company,
       fields ->> '$.tags[*]' AS tags,
       (fields ->> 'date')::TIMESTAMPTZ AS date,
       coalesce(fields ->> 'location', '') AS location,
       coalesce(fields ->> 'description', '') AS description,
       fields ->> 'apply_url' AS apply_url,
       fields ->> 'url' AS url,
       nullif((fields ->> 'salary_min')::DOUBLE, if(json_type(fields, 'salary_min') = 'VARCHAR', NULL, 0))
           AS salary_min,
       nullif((fields ->> 'salary_max')::DOUBLE, if(json_type(fields, 'salary_max') = 'VARCHAR', NULL, 0))
           AS salary_max
FROM checked WHERE feed = 'array' AND valid
