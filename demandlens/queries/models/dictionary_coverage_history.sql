SELECT snapshot_date, count(*) FILTER (technology <> 'other') AS technologies, sum(job_count)::BIGINT AS mentions,
       sum(if(technology <> 'other', job_count, 0))::BIGINT AS classified,
       sum(if(technology = 'other', job_count, 0))::BIGINT AS unclassified,
       100 * unclassified / mentions AS other_percent
FROM demand GROUP BY snapshot_date
