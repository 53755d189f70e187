WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY feed ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY feed, source_job_id ORDER BY snapshot_date) AS island,
           max(snapshot_date) OVER (PARTITION BY feed) AS latest
    FROM history
),
lives AS (
    SELECT feed, source_job_id, count(*)::INT AS days_seen, count(DISTINCT island)::INT AS spells,
           max(snapshot_date) = max(latest) AS listed
    FROM numbered GROUP BY ALL
)
SELECT feed, source_job_id, title, company_name, pub_date, first_seen, last_seen, days_seen, spells, listed
FROM postings JOIN lives USING (feed, source_job_id)
