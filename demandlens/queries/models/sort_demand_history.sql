SELECT *, row_number() OVER (ORDER BY snapshot_date DESC, job_count DESC, technology, tech_group) AS position,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY job_count DESC, technology, tech_group))::INT
           AS day_position
FROM demand
