-- The notions that the queries' SQL statements share.
WITH RECURSIVE
history AS (
    SELECT 'paged' AS feed, * EXCLUDE (row_id) FROM paged_snapshots
    UNION ALL
    SELECT 'array', * EXCLUDE (row_id) FROM array_snapshots
),
feeds AS (SELECT unnest(['paged', 'array']) AS feed),
patterns AS (
    SELECT '[+-]?[0-9]+(\.[0-9]+)?' AS decimal_text,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?' AS local_time,
           '(Z|[+-]\d\d:\d\d)' AS zone,
           ['BIGINT', 'UBIGINT', 'DOUBLE'] AS number_types
),

-- Load rows, and the history once they are applied.
loads AS (
    SELECT DISTINCT *, coalesce(snapshot_date, received_at::DATE) AS day
    FROM load_batches WHERE feed IN ('paged', 'array')
),
last_loads AS (
    SELECT feed, source_job_id, day AS snapshot_date, received_at, run_id, payload,
           first_value(source) OVER (PARTITION BY feed, source_job_id, day ORDER BY received_at, record_id) AS source
    FROM loads
    QUALIFY row_number() OVER (PARTITION BY feed, source_job_id, day ORDER BY received_at DESC, record_id DESC) = 1
),
loaded_history AS (
    SELECT feed, coalesce(h.source, l.source) AS source, source_job_id, snapshot_date,
           coalesce(l.received_at, h.loaded_at) AS loaded_at, coalesce(l.run_id, h.run_id) AS run_id,
           coalesce(l.payload, h.payload) AS payload
    FROM history h FULL JOIN last_loads l USING (feed, source_job_id, snapshot_date)
),

-- Sightings with their staged fields.
documents AS (SELECT *, try_cast(payload AS JSON) AS doc, feed = 'paged' AS paged FROM history),
picked AS (
    SELECT *,
           json_extract(doc, if(paged, '$.categories', '$.tags')) AS category_list,
           json_extract(doc, if(paged, '$.min_salary', '$.salary_min')) AS low,
           json_extract(doc, if(paged, '$.max_salary', '$.salary_max')) AS high,
           json_extract_string(doc, if(paged, '$.pub_date', '$.date')) AS published,
           if(paged, doc ->> 'expiry_date', NULL) AS expires
    FROM documents
),
sightings AS (
    SELECT feed, source_job_id, snapshot_date, loaded_at, doc, low, high,
           json_extract_string(doc, if(paged, '$.title', '$.position')) AS title,
           json_extract_string(doc, if(paged, '$.company_name', '$.company')) AS company_name,
           json_extract_string(doc, if(paged, '$.application_link', '$.apply_url')) AS apply_link,
           coalesce(if(paged, doc ->> 'currency', NULL), 'unknown') AS currency,
           coalesce(if(paged, doc ->> 'salary_period', NULL), 'unknown') AS salary_period,
           if(json_type(category_list) = 'ARRAY', json_extract_string(category_list, '$[*]'), NULL) AS categories,
           coalesce(list_sort(list_distinct([trim(c, ' ') FOR c IN categories IF trim(c, ' ') <> ''])), []) AS tags,
           CASE WHEN json_type(low) IN number_types OR regexp_full_match(low ->> '$', decimal_text)
                THEN try_cast(low ->> '$' AS DOUBLE) END AS min_salary,
           CASE WHEN json_type(high) IN number_types OR regexp_full_match(high ->> '$', decimal_text)
                THEN try_cast(high ->> '$' AS DOUBLE) END AS max_salary,
           list_avg([s FOR s IN [min_salary, max_salary] IF s > 0]) AS pay,
           if(regexp_full_match(published, local_time || zone), try_cast(published AS TIMESTAMPTZ), NULL) AS pub_date,
           if(regexp_full_match(expires, local_time || zone), try_cast(expires AS TIMESTAMPTZ), NULL) AS expiry_date,
           nullif(trim(regexp_replace(lower(company_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS company,
           nullif(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS folded_title,
           date_trunc('week', snapshot_date)::DATE AS week_start
    FROM picked, patterns
),
tags AS (SELECT feed, source_job_id, snapshot_date, week_start, unnest(tags) AS tag FROM sightings),
bridge AS (SELECT DISTINCT source_job_id, snapshot_date, tag AS category FROM tags),

-- Classification and demand.
entries AS (SELECT * FROM tech_keywords WHERE technology <> '' AND keyword <> '' AND tech_group <> ''),
labelled AS (
    SELECT t.*, keyword, coalesce(technology, 'other') AS technology, coalesce(tech_group, 'other') AS tech_group
    FROM tags t LEFT JOIN entries ON contains(lower(tag), lower(keyword))
),
demand AS (
    SELECT snapshot_date, technology, tech_group, count(DISTINCT source_job_id) AS job_count FROM labelled GROUP BY ALL
),
observed AS (SELECT DISTINCT snapshot_date FROM demand),
dense_demand AS (
    SELECT snapshot_date, technology, tech_group, coalesce(job_count, 0) AS job_count
    FROM (SELECT * FROM observed, (SELECT DISTINCT technology, tech_group FROM demand WHERE technology <> 'other'))
    LEFT JOIN demand USING (snapshot_date, technology, tech_group)
),
sighted_technologies AS (
    SELECT DISTINCT feed, source_job_id, snapshot_date, technology FROM labelled WHERE keyword IS NOT NULL
),
loaded_tags AS (
    SELECT source_job_id, snapshot_date, trim(unnest(if(json_type(list) = 'ARRAY', list ->> '$[*]', [])), ' ') AS tag
    FROM (
        SELECT *, json_extract(try_cast(payload AS JSON), if(feed = 'paged', '$.categories', '$.tags')) AS list
        FROM loaded_history
    )
),
loaded_demand AS (
    SELECT snapshot_date, coalesce(technology, 'other') AS technology, coalesce(tech_group, 'other') AS tech_group,
           count(DISTINCT source_job_id) AS job_count
    FROM loaded_tags LEFT JOIN entries ON contains(lower(tag), lower(keyword))
    WHERE tag <> '' GROUP BY ALL
),

-- Postings with their current values, and the clusters of those that are one job.
postings AS (
    SELECT *, min(snapshot_date) OVER posting AS first_seen, snapshot_date AS last_seen
    FROM sightings
    WINDOW posting AS (PARTITION BY feed, source_job_id)
    QUALIFY snapshot_date = max(snapshot_date) OVER posting
),
posting_technologies AS (SELECT * FROM postings JOIN sighted_technologies USING (feed, source_job_id, snapshot_date)),
seniors AS (SELECT *, row_number() OVER (ORDER BY first_seen, feed, source_job_id) AS number FROM postings),
links AS (
    SELECT a.number AS here, b.number AS there FROM seniors a JOIN seniors b USING (apply_link) WHERE apply_link <> ''
    UNION
    SELECT a.number, b.number FROM seniors a JOIN seniors b USING (company, folded_title)
),
reachable AS (
    SELECT number AS origin, number FROM seniors
    UNION
    SELECT origin, there FROM reachable JOIN links ON here = number WHERE there > origin
),
clusters AS (
    SELECT member.feed, member.source_job_id, head.feed AS cluster_feed, head.source_job_id AS cluster_job_id
    FROM (SELECT number, min(origin) AS origin FROM reachable GROUP BY ALL) r
    JOIN seniors member ON member.number = r.number
    JOIN seniors head ON head.number = r.origin
),

-- The feeds' answers, their records and the records' fields.
answers AS (
    SELECT *, try_cast(body AS JSON) AS doc, json_extract(doc, if(feed = 'paged', '$.jobs', '$')) AS elements,
           coalesce(attempt BETWEEN 1 AND 3 AND http_status BETWEEN 200 AND 299 AND json_type(elements) = 'ARRAY'
                    AND (feed = 'array' OR json_type(doc, '$.totalCount') IN ('BIGINT', 'UBIGINT')), false) AS good,
           try_cast(doc ->> 'totalCount' AS BIGINT) AS total_count
    FROM (
        SELECT DISTINCT 'paged' AS feed, * FROM paged_responses
        UNION ALL BY NAME
        SELECT DISTINCT 'array' AS feed, * FROM array_responses
    )
),
records AS (
    SELECT * FROM (
        SELECT feed, response_id, run_id, snapshot_date, fetched_at, page_offset, total_count,
               unnest(json_extract(elements, '$[*]')) AS record,
               unnest(range(json_array_length(elements)::BIGINT))::INT AS record_position
        FROM answers WHERE good
    )
    WHERE feed = 'paged' OR json_exists(record, '$.id')
),
field_rules (feed, name, key, kind, absent) AS (
    VALUES
        ('paged', 'guid', 'guid', 'text', 'invalid'),
        ('paged', 'title', 'title', 'text', 'invalid'),
        ('paged', 'company_name', 'companyName', 'text', 'invalid'),
        ('paged', 'company_slug', 'companySlug', 'text', 'invalid'),
        ('paged', 'company_logo', 'companyLogo', 'text', 'null'),
        ('paged', 'employment_type', 'employmentType', 'text', 'null'),
        ('paged', 'seniority', 'seniority', 'texts', 'empty'),
        ('paged', 'min_salary', 'minSalary', 'number', 'null'),
        ('paged', 'max_salary', 'maxSalary', 'number', 'null'),
        ('paged', 'salary_period', 'salaryPeriod', 'text', 'null'),
        ('paged', 'currency', 'currency', 'text', 'null'),
        ('paged', 'categories', 'categories', 'texts', 'empty'),
        ('paged', 'parent_categories', 'parentCategories', 'texts', 'empty'),
        ('paged', 'location_restrictions', 'locationRestrictions', 'texts', 'empty'),
        ('paged', 'timezone_restrictions', 'timezoneRestrictions', 'numbers', 'empty'),
        ('paged', 'excerpt', 'excerpt', 'text', 'null'),
        ('paged', 'description_html', 'description', 'text', 'null'),
        ('paged', 'application_link', 'applicationLink', 'text', 'invalid'),
        ('paged', 'pub_date', 'pubDate', 'seconds', 'invalid'),
        ('paged', 'expiry_date', 'expiryDate', 'seconds', 'null'),
        ('array', 'guid', 'id', 'text', 'invalid'),
        ('array', 'slug', 'slug', 'text', 'invalid'),
        ('array', 'position', 'position', 'text', 'invalid'),
        ('array', 'company', 'company', 'text', 'invalid'),
        ('array', 'tags', 'tags', 'texts', 'empty'),
        ('array', 'date', 'date', 'instant', 'invalid'),
        ('array', 'location', 'location', 'text', 'empty'),
        ('array', 'description', 'description', 'text', 'empty'),
        ('array', 'apply_url', 'apply_url', 'text', 'invalid'),
        ('array', 'url', 'url', 'text', 'invalid'),
        ('array', 'salary_min', 'salary_min', 'number', 'null'),
        ('array', 'salary_max', 'salary_max', 'number', 'null')
),
field_values AS (
    SELECT feed, response_id, record_position, name, kind, absent,
           '$.' || if(json_exists(record, '$.' || key) OR key IN ('pubDate', 'id'), key, name) AS path,
           json_extract(record, path) AS value, json_type(record, path) AS type
    FROM records JOIN field_rules USING (feed)
),
field_checks AS (
    SELECT *, CASE
        WHEN type IS NULL THEN absent <> 'invalid'
        WHEN type = 'NULL' THEN absent = 'null'
        WHEN kind = 'text' THEN type = 'VARCHAR'
        WHEN kind = 'number' THEN type IN number_types OR regexp_full_match(value ->> '$', decimal_text)
        WHEN kind = 'seconds' THEN type IN number_types
            AND floor(try_cast(value ->> '$' AS DOUBLE)) BETWEEN -62135596800 AND 253402300799
        WHEN kind = 'instant' THEN regexp_full_match(value ->> '$', local_time || zone || '?')
            AND try_cast(value ->> '$' AS TIMESTAMPTZ) IS NOT NULL
        WHEN kind = 'texts' THEN type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
        ELSE type = 'ARRAY' AND json_array_length(value) = len([
            e FOR e IN json_extract(value, '$[*]')
            IF json_type(e) IN number_types OR regexp_full_match(e ->> '$', decimal_text)])
    END AS fits
    FROM field_values, patterns
),
checked AS (
    SELECT r.*, fields, if(json_type(record) = 'OBJECT', coalesce(misfits, []), ['record']) AS bad_fields,
           len(bad_fields) = 0 AS valid
    FROM records r JOIN (
        SELECT feed, response_id, record_position, json_group_object(name, value) AS fields,
               list(name ORDER BY name) FILTER (NOT fits) AS misfits
        FROM field_checks GROUP BY feed, response_id, record_position
    ) USING (feed, response_id, record_position)
),

-- The walk through each paged run, and the records that load.
pages AS (
    SELECT run_id, page_offset, response_id, total_count, json_array_length(elements)::BIGINT AS size
    FROM answers WHERE feed = 'paged' AND good
    QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY attempt, response_id) = 1
),
walk AS (
    SELECT run_id, page_offset, response_id, size, total_count AS advertised_total FROM pages WHERE page_offset = 0
    UNION ALL
    SELECT p.run_id, p.page_offset, p.response_id, p.size, advertised_total
    FROM walk w JOIN pages p ON p.run_id = w.run_id AND p.page_offset = w.page_offset + w.size
    WHERE w.size > 0 AND p.page_offset < advertised_total
),
complete_runs AS (SELECT run_id FROM walk WHERE size = 0 OR page_offset + size >= advertised_total),
walked AS (SELECT c.*, advertised_total FROM checked c JOIN walk USING (response_id) WHERE feed = 'paged'),
loadable AS (
    SELECT * FROM checked WHERE feed = 'array' AND valid
    UNION ALL
    SELECT * EXCLUDE (advertised_total) FROM walked
    WHERE run_id IN (FROM complete_runs) AND run_id NOT IN (SELECT run_id FROM walked WHERE NOT valid)
),
ingested AS (
    SELECT *, fields ->> 'guid' AS source_job_id FROM loadable
    QUALIFY row_number() OVER (
        PARTITION BY feed, source_job_id, snapshot_date ORDER BY fetched_at DESC, response_id DESC, record_position DESC
    ) = 1
),
ingested_history AS (
    SELECT feed, coalesce(d.source, feed) AS source, source_job_id, snapshot_date,
           coalesce(i.fetched_at, d.loaded_at) AS loaded_at, coalesce(i.run_id, d.run_id) AS run_id,
           json_extract_string(coalesce(i.fields, d.doc), if(feed = 'paged', '$.title', '$.position')) AS title
    FROM documents d FULL JOIN ingested i USING (feed, source_job_id, snapshot_date)
)
