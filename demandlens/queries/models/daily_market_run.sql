WITH final_tags AS (
    SELECT source_job_id, snapshot_date, tag FROM tags ANTI JOIN ingested USING (feed, source_job_id, snapshot_date)
    UNION ALL
    SELECT source_job_id, snapshot_date,
           trim(unnest(if(feed = 'paged', fields ->> '$.categories[*]', fields ->> '$.tags[*]')), ' ')
    FROM ingested
)
SELECT snapshot_date, coalesce(technology, 'other') AS technology, coalesce(tech_group, 'other') AS tech_group,
       count(DISTINCT source_job_id) AS job_count
FROM final_tags LEFT JOIN entries ON contains(lower(tag), lower(keyword))
WHERE tag <> '' GROUP BY ALL
