WITH shares AS (
    SELECT *, job_count / listed AS share, snapshot_date - DATE '2026-01-01' AS day
    FROM dense_demand
    JOIN (SELECT snapshot_date, count(DISTINCT source_job_id) AS listed FROM history GROUP BY ALL) USING (snapshot_date)
)
SELECT technology, tech_group, count(*)::INT AS days, avg(share) AS mean_share,
       if(count(*) > 1, regr_slope(share, day), NULL) AS slope,
       if(count(DISTINCT share) > 1, corr(share, day), NULL) AS correlation,
       CASE WHEN correlation >= 0.5 THEN 'rising' WHEN correlation <= -0.5 THEN 'falling' ELSE 'flat' END AS direction
FROM shares GROUP BY technology, tech_group
