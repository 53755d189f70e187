WITH paired AS (
    SELECT feed, source_job_id, snapshot_date, response_id, fields, doc, payload IS NOT NULL AS is_stored
    FROM ingested FULL JOIN documents USING (feed, source_job_id, snapshot_date)
    QUALIFY count(response_id) OVER (PARTITION BY feed, snapshot_date) > 0
),
sides AS (
    SELECT feed, source_job_id, snapshot_date, name, kind,
           nullif(json_extract(doc, '$.' || name), 'null'::JSON) AS kept,
           nullif(json_extract(fields, '$.' || name), 'null'::JSON) AS given,
           CASE WHEN given IS NULL AND absent = 'empty' THEN if(kind = 'text', '""', '[]')::JSON
                WHEN feed = 'array' AND kind = 'number' AND json_type(given) <> 'VARCHAR'
                     AND try_cast(given ->> '$' AS DOUBLE) = 0 THEN NULL
                ELSE given END AS sent
    FROM paired JOIN field_rules USING (feed)
    WHERE is_stored AND response_id IS NOT NULL
),
compared AS (
    SELECT *, CASE
        WHEN sent IS NULL OR kept IS NULL THEN sent IS NULL AND kept IS NULL
        WHEN kind = 'text' THEN json_type(kept) = 'VARCHAR' AND (kept ->> '$') = (sent ->> '$')
        WHEN kind = 'number' THEN (json_type(kept) IN number_types OR regexp_full_match(kept ->> '$', decimal_text))
            AND try_cast(kept ->> '$' AS DOUBLE) = try_cast(sent ->> '$' AS DOUBLE)
        WHEN kind IN ('seconds', 'instant') THEN regexp_full_match(kept ->> '$', local_time || zone)
            AND try_cast(kept ->> '$' AS TIMESTAMPTZ) = if(
                kind = 'seconds', to_timestamp(try_cast(sent ->> '$' AS DOUBLE)), try_cast(sent ->> '$' AS TIMESTAMPTZ))
        WHEN kind = 'texts' THEN json_type(kept) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(kept, '$[*]'))
            AND (kept ->> '$[*]') = (sent ->> '$[*]')
        ELSE json_type(kept) = 'ARRAY' AND try_cast(sent ->> '$[*]' AS DOUBLE[]) = [
            if(json_type(e) IN number_types OR regexp_full_match(e ->> '$', decimal_text),
               try_cast(e ->> '$' AS DOUBLE), NULL)
            FOR e IN json_extract(kept, '$[*]')]
    END AS agrees
    FROM sides, patterns
),
changes AS (
    SELECT feed, source_job_id, snapshot_date, list(name ORDER BY name) AS names
    FROM compared WHERE agrees IS NOT TRUE GROUP BY ALL
)
SELECT feed, source_job_id, snapshot_date,
       CASE WHEN NOT is_stored THEN 'not_stored' WHEN response_id IS NULL THEN 'not_landed'
            WHEN names IS NULL THEN 'same' ELSE 'different' END AS status,
       coalesce(names, []) AS changed_fields, response_id
FROM paired LEFT JOIN changes USING (feed, source_job_id, snapshot_date)
