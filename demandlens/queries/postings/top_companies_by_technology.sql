SELECT technology, (row_number() OVER (PARTITION BY technology ORDER BY count(*) DESC, company))::INT AS position,
       company, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY technology) AS share
FROM posting_technologies WHERE company IS NOT NULL
GROUP BY technology, company QUALIFY position <= 5
