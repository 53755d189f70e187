WITH counted AS (SELECT *, count(*) OVER (PARTITION BY technology) AS alone FROM posting_technologies),
everyone AS (SELECT count(DISTINCT (feed, source_job_id)) AS total FROM counted)
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS postings, a.alone AS postings_a,
       b.alone AS postings_b, count(*) * max(total) / (a.alone * b.alone) AS lift,
       count(*) / (a.alone + b.alone - count(*)) AS jaccard
FROM counted a JOIN counted b USING (feed, source_job_id), everyone
WHERE a.technology < b.technology
GROUP BY a.technology, b.technology, a.alone, b.alone
