SELECT run_id,
       CASE WHEN run_id NOT IN (FROM complete_runs) THEN 'incomplete'
            WHEN invalid > 0 THEN 'invalid'
            ELSE 'passed' END AS status,
       advertised_total, coalesce(page_count, 0) AS pages, coalesce(record_count, 0) AS records,
       coalesce(invalid, 0) AS invalid_records, coalesce(faults, []) AS bad_fields
FROM (SELECT DISTINCT run_id FROM paged_responses)
LEFT JOIN (SELECT run_id, advertised_total, count(*) AS page_count FROM walk GROUP BY ALL) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(*) AS record_count, count(*) FILTER (NOT valid) AS invalid,
           list_sort(list_distinct(flatten(list(bad_fields)))) AS faults
    FROM walked GROUP BY run_id
) USING (run_id)
