SELECT *, (row_number() OVER (ORDER BY job_count DESC, technology, tech_group))::INT AS position
FROM demand WHERE snapshot_date = (SELECT max(snapshot_date) FROM demand)
