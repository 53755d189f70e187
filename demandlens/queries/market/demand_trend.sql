SELECT d.*, avg(e.job_count) FILTER (e.snapshot_date > d.snapshot_date - 7) AS average_7d,
       max(e.job_count) FILTER (e.snapshot_date = d.snapshot_date - 7) AS count_week_ago,
       100 * (d.job_count - count_week_ago) / nullif(count_week_ago, 0) AS change_percent
FROM dense_demand d JOIN dense_demand e
  ON e.technology = d.technology AND e.tech_group = d.tech_group AND e.snapshot_date <= d.snapshot_date
GROUP BY d.snapshot_date, d.technology, d.tech_group, d.job_count
