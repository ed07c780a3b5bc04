-- Encoding then decoding the company gives the input back.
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
       link FROM employee_reviews
