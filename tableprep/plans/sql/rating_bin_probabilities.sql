-- Share of reviews per overall-rating bin.
WITH b AS (SELECT CAST(CASE WHEN r IS NULL THEN NULL WHEN r <= 1 THEN 1 WHEN r <= 2 THEN 2 WHEN r <= 3 THEN 3 WHEN r <= 4 THEN 4 ELSE 5 END AS INTEGER) AS bin
           FROM (SELECT CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r FROM employee_reviews)),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT bin, n, n / (SELECT sum(n) FROM c) AS probability FROM c
