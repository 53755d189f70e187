-- All columns but the record's JSON, whose formatting is free.
SELECT response_id, record_position, run_id, page_offset, total_count FROM records WHERE feed = 'paged'
