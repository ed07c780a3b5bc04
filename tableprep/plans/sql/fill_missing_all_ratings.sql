-- Missing ratings in all six columns filled with each column's mean.
WITH m AS (SELECT avg(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_overall_ratings, avg(CASE WHEN regexp_matches(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_work_balance_stars, avg(CASE WHEN regexp_matches(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_culture_values_stars, avg(CASE WHEN regexp_matches(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_career_opportunities_stars, avg(CASE WHEN regexp_matches(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_comp_benefit_stars, avg(CASE WHEN regexp_matches(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS m_senior_management_stars FROM employee_reviews)
SELECT id,
       company,
       location,
       dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       coalesce(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_overall_ratings) AS overall_ratings,
       coalesce(CASE WHEN regexp_matches(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_work_balance_stars) AS work_balance_stars,
       coalesce(CASE WHEN regexp_matches(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_culture_values_stars) AS culture_values_stars,
       coalesce(CASE WHEN regexp_matches(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_career_opportunities_stars) AS career_opportunities_stars,
       coalesce(CASE WHEN regexp_matches(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_comp_benefit_stars) AS comp_benefit_stars,
       coalesce(CASE WHEN regexp_matches(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END, m.m_senior_management_stars) AS senior_management_stars,
       helpful_count,
       link
FROM employee_reviews, m
