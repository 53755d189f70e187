WITH lives AS (
    SELECT technology, (last_seen - first_seen + 1)::INT AS duration_days,
           last_seen = (SELECT max(snapshot_date) FROM history h WHERE h.feed = p.feed) AS is_open
    FROM posting_technologies p
),
steps AS (
    SELECT technology, duration_days,
           (SELECT count(*) FROM lives o WHERE o.technology = l.technology AND o.duration_days >= l.duration_days)
               AS at_risk,
           count(*) FILTER (NOT is_open) AS closed, count(*) FILTER (is_open) AS still_open
    FROM lives l GROUP BY technology, duration_days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY technology ORDER BY duration_days) AS survival FROM steps
