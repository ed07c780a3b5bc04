-- Reviews without their summary, joined on id to their work TF-IDF scores.
WITH scores AS (
  WITH s AS (
  SELECT count(*) AS n_docs, count_if(list_contains(string_split(coalesce(summary, ''), ' '), 'work')) AS df FROM employee_reviews
)
SELECT id,
       len(list_filter(string_split(coalesce(summary, ''), ' '), lambda x: x = 'work')) / len(string_split(coalesce(summary, ''), ' ')) AS tf,
       len(list_filter(string_split(coalesce(summary, ''), ' '), lambda x: x = 'work')) / len(string_split(coalesce(summary, ''), ' '))
         * CASE WHEN s.df > 0 THEN ln(s.n_docs / s.df) END AS tf_idf
FROM employee_reviews, s
)
SELECT e.id, company, location, dates, job_title, pros, cons, advice_to_mgmt, overall_ratings, work_balance_stars, culture_values_stars, career_opportunities_stars, comp_benefit_stars, senior_management_stars, helpful_count, link, scores.tf, scores.tf_idf
FROM employee_reviews e JOIN scores ON e.id = scores.id
