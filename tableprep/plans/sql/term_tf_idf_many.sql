-- TF-IDF of each listed term in each summary containing it.
WITH r AS (SELECT row_number() OVER () AS rid, id, string_split(coalesce(summary, ''), ' ') AS toks FROM employee_reviews),
t AS (SELECT DISTINCT rid, unnest(toks) AS tok FROM r),
f AS (SELECT tok, count(*) AS df FROM t GROUP BY tok),
n AS (SELECT count(*) AS n_docs FROM employee_reviews)
SELECT r.id, q.term_id,
       len(list_filter(r.toks, lambda x: x = q.term)) / len(r.toks) AS tf,
       len(list_filter(r.toks, lambda x: x = q.term)) / len(r.toks) * ln(n.n_docs / f.df) AS tf_idf
FROM r JOIN query_terms q ON list_contains(r.toks, q.term) JOIN f ON f.tok = q.term, n
