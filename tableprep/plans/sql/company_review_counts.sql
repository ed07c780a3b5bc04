-- Reviews per company, largest first.
SELECT company, count(*) AS n FROM employee_reviews GROUP BY company
ORDER BY n DESC, company ASC NULLS LAST
