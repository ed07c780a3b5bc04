-- Reviews dated on or after 2017-01-01.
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
       link FROM employee_reviews WHERE CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END >= DATE '2017-01-01'
