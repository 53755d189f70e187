SELECT snapshot_date, technology, tech_group, count(*) AS job_count, count(*) FILTER (in_paged) AS paged_count,
       count(*) FILTER (in_array) AS array_count, count(*) FILTER (in_paged AND in_array) AS shared_ids
FROM (
    SELECT snapshot_date, technology, tech_group, source_job_id, bool_or(feed = 'paged') AS in_paged,
           bool_or(feed = 'array') AS in_array
    FROM labelled GROUP BY ALL
)
GROUP BY ALL
