SELECT feed, source_job_id, currency, salary_period, min_salary, max_salary, median_pay,
       list_sort(list_distinct([
           if(min_salary <= 0 OR max_salary <= 0, 'not_positive', NULL),
           if(min_salary > max_salary AND max_salary > 0, 'swapped', NULL),
           if(pay > 10 * median_pay, 'too_high', NULL),
           if(10 * pay < median_pay, 'too_low', NULL)])) AS issues
FROM (SELECT *, median(pay) OVER (PARTITION BY currency, salary_period) AS median_pay FROM postings)
WHERE issues <> []
