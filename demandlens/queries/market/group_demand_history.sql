SELECT *, mentions / sum(mentions) OVER (PARTITION BY snapshot_date) AS share,
       (row_number() OVER (PARTITION BY snapshot_date ORDER BY mentions DESC, tech_group))::INT AS position
FROM (
    SELECT snapshot_date, tech_group, count(DISTINCT (source_job_id, technology)) AS mentions,
           count(DISTINCT source_job_id) AS jobs
    FROM labelled WHERE technology <> 'other' GROUP BY ALL
)
