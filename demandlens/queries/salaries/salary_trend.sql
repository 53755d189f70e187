WITH week_ends AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY feed, source_job_id, week_start ORDER BY snapshot_date DESC) = 1
),
medians AS (
    SELECT week_start, technology, currency, salary_period, count(*) AS postings, median(pay) AS median_pay
    FROM week_ends JOIN sighted_technologies USING (feed, source_job_id, snapshot_date)
    WHERE pay IS NOT NULL GROUP BY ALL
)
SELECT m.*, 100 * (m.median_pay - b.median_pay) / b.median_pay AS change_percent
FROM medians m LEFT JOIN medians b
  ON (b.week_start + 7, b.technology, b.currency, b.salary_period)
   = (m.week_start, m.technology, m.currency, m.salary_period)
