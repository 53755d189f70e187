SELECT feed, source_job_id, snapshot_date, source, name AS source_name, homepage, attribution_required,
       'Data from ' || name || ' (' || homepage || ')' AS attribution
FROM history LEFT JOIN feed_sources USING (source)
