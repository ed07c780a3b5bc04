-- Mean overall, work-balance, culture and career ratings per company.
SELECT company,
       avg(CASE WHEN regexp_matches(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(overall_ratings, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_overall_ratings,
       avg(CASE WHEN regexp_matches(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(work_balance_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_work_balance_stars,
       avg(CASE WHEN regexp_matches(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(culture_values_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_culture_values_stars,
       avg(CASE WHEN regexp_matches(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(regexp_replace(career_opportunities_stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS avg_career_opportunities_stars
FROM employee_reviews GROUP BY company
