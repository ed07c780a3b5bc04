-- All six ratings divided by 5.
SELECT id,
       company,
       location,
       dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS overall_ratings,
       CASE WHEN regexp_matches(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS work_balance_stars,
       CASE WHEN regexp_matches(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS culture_values_stars,
       CASE WHEN regexp_matches(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS career_opportunities_stars,
       CASE WHEN regexp_matches(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS comp_benefit_stars,
       CASE WHEN regexp_matches(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END / 5.0 AS senior_management_stars,
       helpful_count,
       link
FROM employee_reviews
