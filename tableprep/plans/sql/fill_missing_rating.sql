-- Missing overall ratings filled with the mean of the present ones.
WITH m AS (SELECT avg(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m FROM employee_reviews)
SELECT id,
       company,
       location,
       dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       coalesce(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m) AS overall_ratings,
       work_balance_stars,
       culture_values_stars,
       career_opportunities_stars,
       comp_benefit_stars,
       senior_management_stars,
       helpful_count,
       link
FROM employee_reviews, m
