WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM (SELECT DISTINCT snapshot_date FROM history)
),
feed_days AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS last_load
    FROM (SELECT DISTINCT feed, snapshot_date FROM history)
),
unseen AS (
    SELECT DISTINCT d.snapshot_date, source_job_id, true AS feed_is_missing
    FROM history h JOIN days d ON day_before = h.snapshot_date
    WHERE NOT EXISTS (FROM feed_days f WHERE f.feed = h.feed AND f.snapshot_date = d.snapshot_date)
),
carried_on AS (
    SELECT DISTINCT h.snapshot_date, source_job_id, true AS in_last_load
    FROM history h JOIN feed_days USING (feed, snapshot_date)
    WHERE EXISTS (
        FROM history e WHERE (e.feed, e.source_job_id) = (h.feed, h.source_job_id) AND e.snapshot_date = last_load
    )
),
counted AS (SELECT DISTINCT snapshot_date, source_job_id, technology, tech_group, true AS counts FROM labelled),
carried AS (
    SELECT d.snapshot_date, c.* EXCLUDE (snapshot_date) FROM counted c JOIN days d ON day_before = c.snapshot_date
),
compared AS (
    SELECT snapshot_date, technology, tech_group, now.counts AS counts_now, earlier.counts AS counted_before,
           feed_is_missing, in_last_load,
           (SELECT count(DISTINCT h.snapshot_date) = 2 FROM history h
            WHERE h.source_job_id = coalesce(now.source_job_id, earlier.source_job_id)
              AND h.snapshot_date IN (days.snapshot_date, day_before)) AS on_both_days
    FROM counted now FULL JOIN carried earlier USING (snapshot_date, source_job_id, technology, tech_group)
    JOIN days USING (snapshot_date)
    LEFT JOIN unseen USING (snapshot_date, source_job_id)
    LEFT JOIN carried_on USING (snapshot_date, source_job_id)
)
SELECT snapshot_date, technology, tech_group, count(counted_before) AS previous_count, count(counts_now) AS job_count,
       count(*) FILTER (counts_now AND counted_before) AS kept,
       count(*) FILTER (counted_before IS NULL AND NOT on_both_days AND in_last_load IS NULL) AS listed,
       count(*) FILTER (counted_before IS NULL AND on_both_days) AS tagged,
       count(*) FILTER (counts_now IS NULL AND NOT on_both_days AND feed_is_missing IS NULL) AS delisted,
       count(*) FILTER (counts_now IS NULL AND on_both_days) AS untagged,
       count(*) FILTER (counts_now IS NULL AND NOT on_both_days AND feed_is_missing) AS feed_missing,
       count(*) FILTER (counted_before IS NULL AND NOT on_both_days AND in_last_load) AS feed_resumed
FROM compared GROUP BY ALL
