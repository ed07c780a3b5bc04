-- Ratings as doubles, the date as a date, the helpful count as a bigint.
SELECT id,
       company,
       location,
       CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END AS dates,
       job_title,
       summary,
       pros,
       cons,
       advice_to_mgmt,
       CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS overall_ratings,
       CASE WHEN regexp_matches(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS work_balance_stars,
       CASE WHEN regexp_matches(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS culture_values_stars,
       CASE WHEN regexp_matches(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS career_opportunities_stars,
       CASE WHEN regexp_matches(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(comp_benefit_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS comp_benefit_stars,
       CASE WHEN regexp_matches(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(senior_management_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS senior_management_stars,
       CASE WHEN regexp_matches(regexp_replace(helpful_count, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(helpful_count, '^\s+|\s+$', '', 'g') AS BIGINT) END AS helpful_count,
       link
FROM employee_reviews
