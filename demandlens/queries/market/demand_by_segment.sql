WITH listed AS (
    SELECT technology, count(*) OVER (PARTITION BY technology) AS total,
           unnest(['seniority', 'location', 'employment_type']) AS dimension,
           unnest([doc ->> '$.seniority[*]', doc ->> '$.location_restrictions[*]', [doc ->> 'employment_type']])
               AS given
    FROM posting_technologies WHERE feed = 'paged'
),
segments AS (
    SELECT *, unnest(coalesce(nullif(list_distinct([s FOR s IN given IF s <> '']), []), ['unspecified'])) AS segment
    FROM listed
)
SELECT technology, dimension, segment, count(*) AS postings, count(*) / max(total) AS share FROM segments GROUP BY ALL
