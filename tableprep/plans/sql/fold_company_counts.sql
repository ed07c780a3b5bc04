-- Reviews per fold and company.
WITH r AS (SELECT company, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () // 5 AS size FROM employee_reviews)
SELECT CAST(p // size AS INTEGER) AS fold, company, count(*) AS n FROM r WHERE size > 0 AND p < 5 * size GROUP BY ALL
