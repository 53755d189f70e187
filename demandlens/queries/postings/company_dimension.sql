WITH names AS (SELECT company, company_name, count(*) AS uses FROM postings GROUP BY ALL),
stacks AS (SELECT company, technology, count(*) AS uses FROM posting_technologies GROUP BY ALL)
SELECT company,
       (SELECT first(company_name ORDER BY uses DESC, company_name) FROM names WHERE company = p.company)
           AS display_name,
       count(*) FILTER (feed = 'paged') AS paged_postings, count(*) FILTER (feed = 'array') AS array_postings,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen,
       (SELECT count(*) FROM stacks WHERE company = p.company)::INT AS technologies,
       (SELECT first(technology ORDER BY uses DESC, technology) FROM stacks WHERE company = p.company) AS top_technology
FROM postings p WHERE company IS NOT NULL GROUP BY company
