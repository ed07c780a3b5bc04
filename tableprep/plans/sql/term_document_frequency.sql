-- Document frequency and idf of each listed query term over summaries.
WITH t AS (SELECT DISTINCT row_number() OVER () AS rid, unnest(string_split(coalesce(summary, ''), ' ')) AS tok FROM employee_reviews),
f AS (SELECT tok, count(*) AS df FROM (SELECT DISTINCT rid, tok FROM t) GROUP BY tok),
n AS (SELECT count(*) AS n_docs FROM employee_reviews)
SELECT q.term_id, q.term, n.n_docs, CAST(coalesce(f.df, 0) AS BIGINT) AS doc_freq,
       CASE WHEN f.df > 0 THEN ln(n.n_docs / f.df) END AS idf
FROM query_terms q LEFT JOIN f ON f.tok = q.term, n
