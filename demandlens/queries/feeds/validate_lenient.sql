SELECT response_id, record_position, record ->> 'id' AS raw_id, valid AS accepted, bad_fields
FROM checked WHERE feed = 'array'
