WITH texts AS (
    SELECT feed, source_job_id, unnest([title, regexp_replace(
        json_extract_string(doc, if(feed = 'paged', '$.description_html', '$.description')),
        '<[^<>]*>|&#?\w+;', ' ', 'g')]) AS text
    FROM postings
),
spellings AS (SELECT technology, unnest([technology, keyword]) AS text, unnest([true, false]) AS cased FROM entries),
phrases AS (
    SELECT *, regexp_extract_all(if(cased, text, lower(text)), '[\p{L}\p{Nd}][\p{L}\p{Nd}+#]*') AS words,
           ' ' || array_to_string(words, ' ') || ' ' AS phrase
    FROM (SELECT *, unnest([true, false]) AS cased FROM texts UNION ALL BY NAME FROM spellings)
),
naming AS (
    SELECT DISTINCT t.feed, t.source_job_id, s.technology, true AS is_named
    FROM phrases t JOIN phrases s ON t.cased = s.cased AND contains(t.phrase, s.phrase)
    WHERE t.feed IS NOT NULL AND s.technology IS NOT NULL AND trim(s.phrase) <> ''
)
SELECT technology, count(last_seen) AS tagged, count(is_named) AS named,
       count(*) FILTER (last_seen IS NULL) AS named_untagged, 1 - named_untagged / nullif(named, 0) AS tag_recall
FROM posting_technologies FULL JOIN naming USING (feed, source_job_id, technology) GROUP BY technology
