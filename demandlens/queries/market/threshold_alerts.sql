WITH annual AS (SELECT * FROM sightings WHERE currency = 'USD' AND salary_period = 'annual'),
daily AS (
    SELECT snapshot_date, technology, len(list_distinct(list(source_job_id)))::DOUBLE AS ids, count(pay) AS salaries,
           median(pay) AS salary
    FROM sighted_technologies LEFT JOIN annual USING (feed, source_job_id, snapshot_date) GROUP BY ALL
),
compared AS (
    SELECT o.snapshot_date, b.technology, unnest(['demand', 'salary']) AS metric,
           unnest([b.ids, b.salary]) AS previous_value, unnest([coalesce(a.ids, 0), a.salary]) AS current_value,
           unnest([b.ids >= 5, b.salaries >= 3 AND a.salaries >= 3]) AS enough, unnest([4, 10]) AS times
    FROM daily b JOIN observed o ON o.snapshot_date = b.snapshot_date + 7
    LEFT JOIN daily a ON a.snapshot_date = o.snapshot_date AND a.technology = b.technology
)
SELECT * EXCLUDE (enough, times), if(current_value > previous_value, 'up', 'down') AS direction
FROM compared WHERE enough AND times * abs(current_value - previous_value) >= previous_value
