WITH drafted AS (
    SELECT DISTINCT snapshot_date, source_job_id, coalesce(technology, 'other') AS technology,
           coalesce(tech_group, 'other') AS tech_group, 1 AS is_after
    FROM tags LEFT JOIN (FROM draft_keywords WHERE technology <> '' AND keyword <> '' AND tech_group <> '')
      ON contains(lower(tag), lower(keyword))
),
in_force AS (SELECT DISTINCT snapshot_date, source_job_id, technology, tech_group, 1 AS is_before FROM labelled)
SELECT snapshot_date, technology, tech_group, count(is_before) AS count_before, count(is_after) AS count_after,
       count(*) FILTER (is_before IS NULL) AS gained, count(*) FILTER (is_after IS NULL) AS lost
FROM in_force FULL JOIN drafted USING (snapshot_date, source_job_id, technology, tech_group)
GROUP BY snapshot_date, technology, tech_group HAVING gained + lost > 0
