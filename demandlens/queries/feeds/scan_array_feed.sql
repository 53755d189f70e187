-- All columns but the record's JSON, whose formatting is free.
SELECT response_id, record_position, run_id FROM records WHERE feed = 'array'
