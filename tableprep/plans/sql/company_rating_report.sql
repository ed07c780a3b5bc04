-- Per company: reviews, share of all reviews, mean overall rating.
WITH c AS (SELECT company, count(*) AS n, avg(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_overall
           FROM employee_reviews GROUP BY company)
SELECT company, n, n / (SELECT sum(n) FROM c) AS probability, avg_overall FROM c
