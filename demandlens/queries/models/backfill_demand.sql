SELECT snapshot_date, technology, tech_group, coalesce(b.job_count, 0) AS count_before,
       coalesce(a.job_count, 0) AS count_after
FROM demand b FULL JOIN loaded_demand a USING (snapshot_date, technology, tech_group)
WHERE snapshot_date IN (SELECT day FROM loads)
