WITH objects AS (SELECT *, count(*) OVER (PARTITION BY feed) AS total FROM records WHERE json_type(record) = 'OBJECT')
SELECT o.feed, member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS records, count(*) / max(total) AS share,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(rule.name) > 0 AS declared
FROM objects o CROSS JOIN json_each(o.record) member
LEFT JOIN field_rules rule ON rule.feed = o.feed AND rule.key = member.key
GROUP BY 1, 2, 3
