SELECT feed, snapshot_date, count(*) AS responses, count(DISTINCT (run_id, page_offset)) AS requests,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (NOT good) AS bad_responses,
       count(DISTINCT (run_id, page_offset)) FILTER (attempt > 1) AS retried_requests,
       requests - count(DISTINCT (run_id, page_offset)) FILTER (good) AS failed_requests
FROM answers GROUP BY feed, snapshot_date
