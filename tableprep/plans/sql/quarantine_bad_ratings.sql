-- Rating cells that are neither missing nor a decimal number.
WITH cells AS (
  SELECT id, 'overall_ratings' AS "column", overall_ratings AS value FROM employee_reviews
  UNION ALL SELECT id, 'work_balance_stars' AS "column", work_balance_stars AS value FROM employee_reviews
  UNION ALL SELECT id, 'culture_values_stars' AS "column", culture_values_stars AS value FROM employee_reviews
  UNION ALL SELECT id, 'career_opportunities_stars' AS "column", career_opportunities_stars AS value FROM employee_reviews
  UNION ALL SELECT id, 'comp_benefit_stars' AS "column", comp_benefit_stars AS value FROM employee_reviews
  UNION ALL SELECT id, 'senior_management_stars' AS "column", senior_management_stars AS value FROM employee_reviews
)
SELECT id, "column", value FROM cells
WHERE value IS NOT NULL AND value <> 'none'
  AND NOT regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
