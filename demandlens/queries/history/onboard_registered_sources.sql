WITH further AS (SELECT source FROM feed_sources WHERE source NOT IN ('paged', 'array')),
routed AS (SELECT * REPLACE (if(feed = 'paged' AND source IN (FROM further), source, feed) AS feed) FROM loads),
arrivals AS (
    SELECT feed, source_job_id, day AS snapshot_date, count(*) AS arrived,
           last(payload ORDER BY received_at, record_id) AS payload
    FROM routed GROUP BY feed, source_job_id, day
),
merged AS (
    SELECT feed, source_job_id, snapshot_date, arrived, h.payload IS NULL AS is_new,
           json_extract(try_cast(coalesce(a.payload, h.payload) AS JSON), if(feed = 'array', '$.tags', '$.categories'))
               AS list
    FROM history h FULL JOIN arrivals a USING (feed, source_job_id, snapshot_date)
),
mentioned AS (
    SELECT DISTINCT feed, snapshot_date,
           [source_job_id, coalesce(technology, 'other'), coalesce(tech_group, 'other')] AS mention
    FROM (SELECT *, trim(unnest(if(json_type(list) = 'ARRAY', list ->> '$[*]', [])), ' ') AS tag FROM merged)
    LEFT JOIN entries ON contains(lower(tag), lower(keyword))
    WHERE tag <> ''
),
changes AS (
    SELECT feed, snapshot_date, count(*) FILTER (is_new) AS inserts, sum(arrived) AS applied FROM merged GROUP BY ALL
),
grid AS (FROM (FROM feeds UNION FROM further), (SELECT DISTINCT snapshot_date FROM arrivals))
SELECT feed, snapshot_date, coalesce(inserts, 0) AS inserted, coalesce(applied - inserts, 0)::BIGINT AS updated,
       (SELECT count(*) FROM mentioned m WHERE m.feed = g.feed AND m.snapshot_date = g.snapshot_date) AS feed_mentions,
       (SELECT count(DISTINCT mention) FROM mentioned m WHERE m.snapshot_date = g.snapshot_date) AS mentions,
       'Data from ' || name || ' (' || homepage || ')' AS attribution
FROM grid g LEFT JOIN changes USING (feed, snapshot_date) LEFT JOIN feed_sources ON source = feed
