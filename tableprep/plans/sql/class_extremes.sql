-- The companies with the most and the fewest reviews; ties to the smaller name, NULL last.
WITH c AS (SELECT company, count(*) AS n FROM employee_reviews GROUP BY company)
SELECT * FROM (
  SELECT 'majority' AS kind, company, n FROM c ORDER BY n DESC, company ASC NULLS LAST LIMIT 1
) UNION ALL SELECT * FROM (
  SELECT 'minority' AS kind, company, n FROM c ORDER BY n ASC, company ASC NULLS LAST LIMIT 1
)
