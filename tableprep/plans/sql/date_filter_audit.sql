-- Rows the date filter keeps and removes.
WITH d AS (SELECT CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END AS day FROM employee_reviews)
SELECT count(*) AS total, CAST(count_if(day >= DATE '2017-01-01') AS BIGINT) AS kept,
       CAST(count(*) - count_if(day >= DATE '2017-01-01') AS BIGINT) AS removed
FROM d
