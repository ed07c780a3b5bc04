-- Five equal folds by id order; the last N mod 5 rows are left out.
WITH r AS (SELECT *, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () // 5 AS size FROM employee_reviews)
SELECT id,
       company,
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
       link, CAST(p // size AS INTEGER) AS fold FROM r WHERE size > 0 AND p < 5 * size
