-- All columns but the record's JSON, whose formatting is free.
SELECT run_id, page_offset + record_position AS record_offset, response_id, advertised_total,
       if(json_type(record, '$.guid') = 'VARCHAR', record ->> 'guid', NULL) AS guid
FROM walked WHERE run_id IN (FROM complete_runs)
