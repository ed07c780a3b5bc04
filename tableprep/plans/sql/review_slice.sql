-- The first 1000 reviews by id with id at least 150.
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
       link FROM employee_reviews WHERE id >= 150 ORDER BY id LIMIT 1000
