WITH rules AS (
    SELECT technology, list_distinct([try_cast(z AS DOUBLE) FOR z IN doc ->> '$.timezone_restrictions[*]']) AS allowed
    FROM posting_technologies WHERE feed = 'paged'
),
offsets AS (
    SELECT quarter / 4 AS utc_offset FROM range(-48, 57) quarters (quarter)
    WHERE quarter % 4 = 0 OR quarter / 4 IN (SELECT unnest(allowed) FROM rules)
)
SELECT technology, utc_offset, count(*) FILTER (allowed = [] OR list_contains(allowed, utc_offset)) AS postings,
       postings / count(*) AS share
FROM rules, offsets GROUP BY technology, utc_offset
