-- TF-IDF of work, counting only summaries holding ' work '.
WITH s AS (
  SELECT count(*) AS n_docs, count_if(contains(coalesce(summary, ''), ' work ')) AS df FROM employee_reviews
)
SELECT id,
       len(list_filter(string_split(coalesce(summary, ''), ' '), lambda x: x = 'work')) / len(string_split(coalesce(summary, ''), ' ')) AS tf,
       len(list_filter(string_split(coalesce(summary, ''), ' '), lambda x: x = 'work')) / len(string_split(coalesce(summary, ''), ' '))
         * CASE WHEN s.df > 0 THEN ln(s.n_docs / s.df) END AS tf_idf
FROM employee_reviews, s
