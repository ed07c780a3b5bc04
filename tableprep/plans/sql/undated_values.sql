-- Raw date texts that do not parse, with their counts.
SELECT dates, count(*) AS n FROM employee_reviews WHERE (CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END) IS NULL GROUP BY dates
