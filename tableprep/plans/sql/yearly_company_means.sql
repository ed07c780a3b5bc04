-- Reviews and mean overall rating per company and review year.
WITH d AS (SELECT company, CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END AS day, CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r FROM employee_reviews)
SELECT company, CAST(year(day) AS INTEGER) AS year, count(*) AS n, avg(r) AS avg_overall
FROM d WHERE day IS NOT NULL GROUP BY ALL
