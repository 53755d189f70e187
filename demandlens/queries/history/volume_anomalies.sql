WITH days AS (
    SELECT feed, unnest(generate_series(
        min(snapshot_date), (SELECT max(snapshot_date) FROM history), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM history GROUP BY feed
),
counted AS (
    SELECT feed, snapshot_date, count(source_job_id) AS row_count
    FROM days LEFT JOIN history USING (feed, snapshot_date) GROUP BY ALL
),
measured AS (
    SELECT *, if(count(*) OVER recent >= 7, median(row_count::DOUBLE) OVER recent, NULL) AS baseline,
           if(count(*) OVER recent >= 7, list_mad(list(row_count::DOUBLE) OVER recent), NULL) AS spread
    FROM counted
    WINDOW recent AS (PARTITION BY feed ORDER BY snapshot_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (row_count - baseline) / (1.4826 * greatest(spread, 1)) AS score,
       CASE WHEN score IS NULL THEN 'unscored' WHEN score > 3.5 THEN 'spike' WHEN score < -3.5 THEN 'collapse'
            ELSE 'normal' END AS label
FROM measured
