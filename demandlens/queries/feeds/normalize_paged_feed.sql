SELECT response_id, record_position, total_count,
       fields ->> 'guid' AS guid,
       fields ->> 'title' AS title,
       fields ->> 'company_name' AS company_name,
       fields ->> 'company_slug' AS company_slug,
       fields ->> 'company_logo' AS company_logo,
       fields ->> 'employment_type' AS employment_type,
       fields ->> '$.seniority[*]' AS seniority,
       (fields ->> 'min_salary')::DOUBLE AS min_salary,
       (fields ->> 'max_salary')::DOUBLE AS max_salary,
       fields ->> 'salary_period' AS salary_period,
       fields ->> 'currency' AS currency,
       fields ->> '$.categories[*]' AS categories,
       fields ->> '$.parent_categories[*]' AS parent_categories,
       fields ->> '$.location_restrictions[*]' AS location_restrictions,
       (fields ->> '$.timezone_restrictions[*]')::DOUBLE[] AS timezone_restrictions,
       fields ->> 'excerpt' AS excerpt,
       fields ->> 'description_html' AS description_html,
       fields ->> 'application_link' AS application_link,
       to_timestamp((fields ->> 'pub_date')::DOUBLE) AS pub_date,
       to_timestamp((fields ->> 'expiry_date')::DOUBLE) AS expiry_date
FROM checked WHERE feed = 'paged' AND valid
