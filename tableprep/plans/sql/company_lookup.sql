-- Distinct companies numbered from 0 in code-point order, NULL last.
SELECT company, CAST(row_number() OVER (ORDER BY company ASC NULLS LAST) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT company FROM employee_reviews)
