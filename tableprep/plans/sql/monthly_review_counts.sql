-- Reviews per company and review month.
WITH d AS (SELECT company, CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END AS day FROM employee_reviews)
SELECT company, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n
FROM d WHERE day IS NOT NULL GROUP BY ALL
