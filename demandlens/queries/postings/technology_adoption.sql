WITH asked AS (
    SELECT DISTINCT company, s.week_start, technology
    FROM labelled JOIN sightings s USING (feed, source_job_id, snapshot_date)
    WHERE company IS NOT NULL AND technology <> 'other'
),
placed AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY company, technology) AS is_first_time,
           EXISTS (FROM sightings s WHERE s.company = a.company AND s.week_start < a.week_start) AS was_hiring
    FROM asked a
)
SELECT week_start, technology, count(*) AS companies, count(*) FILTER (is_first_time AND was_hiring) AS adopters,
       count(*) FILTER (NOT was_hiring) AS newcomers
FROM placed GROUP BY ALL
