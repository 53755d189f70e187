WITH days AS (SELECT feed, snapshot_date, list(source_job_id) AS ids FROM history GROUP BY ALL),
compared AS (
    SELECT *, lag(snapshot_date) OVER by_day AS previous_date, coalesce(lag(ids) OVER by_day, []) AS previous_ids,
           coalesce(flatten(list(ids) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS known_ids
    FROM days WINDOW by_day AS (PARTITION BY feed ORDER BY snapshot_date)
)
SELECT feed, snapshot_date, previous_date, len(ids) AS listed, listed - len(list_intersect(ids, known_ids)) AS added,
       len(list_intersect(ids, previous_ids)) AS continued, listed - added - continued AS returned,
       len(previous_ids) - continued AS removed
FROM compared
