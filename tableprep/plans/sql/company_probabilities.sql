-- Each company's share of all reviews.
WITH c AS (SELECT company, count(*) AS n FROM employee_reviews GROUP BY company)
SELECT company, n / (SELECT sum(n) FROM c) AS probability FROM c
