-- Reviews per company and overall-rating bin.
SELECT company, CAST(CASE WHEN r IS NULL THEN NULL WHEN r <= 1 THEN 1 WHEN r <= 2 THEN 2 WHEN r <= 3 THEN 3 WHEN r <= 4 THEN 4 ELSE 5 END AS INTEGER) AS bin, count(*) AS n
FROM (SELECT company, CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r FROM employee_reviews)
GROUP BY ALL
