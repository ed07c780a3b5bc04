-- Distinct companies numbered from 0 in code-point order, NULL last.
SELECT job_title, CAST(row_number() OVER (ORDER BY job_title ASC NULLS LAST) - 1 AS BIGINT) AS id
FROM (SELECT DISTINCT job_title FROM employee_reviews)
