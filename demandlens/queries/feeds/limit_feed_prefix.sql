SELECT feed_limit, response_id, record_position, record ->> 'id' AS guid
FROM (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY record_position) AS place,
           count(*) OVER (PARTITION BY response_id) AS places
    FROM checked WHERE feed = 'array'
), (VALUES (5), (0), (-2)) limits (feed_limit)
WHERE valid AND place <= if(feed_limit > 0, feed_limit, places + feed_limit)
