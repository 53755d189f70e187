WITH RECURSIVE subsets AS (
    SELECT feed, source_job_id, [technology] AS members FROM posting_technologies
    UNION ALL
    SELECT feed, source_job_id, list_append(members, technology)
    FROM subsets JOIN posting_technologies USING (feed, source_job_id)
    WHERE len(members) < 5 AND technology > members[-1]
),
everyone AS (SELECT count(DISTINCT (feed, source_job_id)) AS total FROM posting_technologies)
SELECT array_to_string(members, ' | ') AS stack, len(members)::INT AS stack_size, count(*) AS postings,
       count(*) / total AS support
FROM subsets, everyone WHERE len(members) > 1
GROUP BY members, total HAVING count(*) >= 3 AND 100 * count(*) >= total
