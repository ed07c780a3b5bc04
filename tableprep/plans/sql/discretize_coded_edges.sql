-- Overall rating replaced by its bin (edges 1, 2, 3, 14).
WITH b AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r FROM employee_reviews)
SELECT id,
       company,
       location,
       dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       CAST(CASE WHEN r IS NULL THEN NULL WHEN r <= 1 THEN 1 WHEN r <= 2 THEN 2 WHEN r <= 3 THEN 3 WHEN r <= 14 THEN 4 ELSE 5 END AS INTEGER) AS overall_ratings,
       work_balance_stars,
       culture_values_stars,
       career_opportunities_stars,
       comp_benefit_stars,
       senior_management_stars,
       helpful_count,
       link
FROM b
