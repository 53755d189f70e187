-- All columns up to the degrees of freedom; SQL has no t distribution.
WITH split AS (
    SELECT t.technology, p.currency, p.salary_period, p.pay, (p.feed, p.source_job_id, t.technology) IN (
        SELECT (feed, source_job_id, technology) FROM posting_technologies) AS has
    FROM postings p, (SELECT DISTINCT technology FROM entries) t WHERE p.pay IS NOT NULL
),
sides AS (
    SELECT technology, currency, salary_period, has, count(*) AS n, avg(pay) AS mean, var_samp(pay) / count(*) AS error,
           count(DISTINCT pay) > 1 AS varies
    FROM split GROUP BY ALL HAVING count(*) >= 5
)
SELECT technology, currency, salary_period, a.n AS n_with, b.n AS n_without,
       a.mean AS mean_with, b.mean AS mean_without,
       (a.mean - b.mean) / sqrt(a.error + b.error) AS t_statistic,
       (a.error + b.error) ^ 2 / (a.error ^ 2 / (a.n - 1) + b.error ^ 2 / (b.n - 1)) AS degrees_of_freedom
FROM sides a JOIN sides b USING (technology, currency, salary_period)
WHERE a.has AND NOT b.has AND (a.varies OR b.varies)
