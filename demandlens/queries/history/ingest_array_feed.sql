-- All columns but the payload, whose formatting is free.
SELECT * EXCLUDE (feed) FROM ingested_history WHERE feed = 'array'
