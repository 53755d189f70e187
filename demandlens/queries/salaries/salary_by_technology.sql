SELECT technology, currency, salary_period, count(*) AS postings, count(pay) AS with_pay, avg(pay) AS mean_pay,
       quantile_cont(pay, 0.25) AS p25, median(pay) AS median_pay, quantile_cont(pay, 0.75) AS p75
FROM posting_technologies GROUP BY ALL
