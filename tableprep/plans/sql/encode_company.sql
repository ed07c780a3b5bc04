-- Reviews with the company replaced by its lookup code; NULL stays NULL.
WITH lookup AS (
  SELECT company AS value, CAST(row_number() OVER (ORDER BY company ASC NULLS LAST) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT company FROM employee_reviews)
)
SELECT e.id,
       lookup.code AS company,
       location,
       dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       overall_ratings,
       work_balance_stars,
       culture_values_stars,
       career_opportunities_stars,
       comp_benefit_stars,
       senior_management_stars,
       helpful_count,
       link
FROM employee_reviews e LEFT JOIN lookup ON e.company = lookup.value
