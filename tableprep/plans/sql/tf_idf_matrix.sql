-- TF-IDF of every distinct summary word in every review.
WITH r AS (SELECT row_number() OVER () AS rid, id, string_split(coalesce(summary, ''), ' ') AS toks FROM employee_reviews),
t AS (SELECT rid, id, len(toks) AS n_tok, unnest(toks) AS word FROM r),
c AS (SELECT rid, id, n_tok, word, count(*) AS occ FROM t WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS doc_freq FROM c GROUP BY word)
SELECT c.id, c.word, c.occ / c.n_tok AS tf,
       c.occ / c.n_tok * ln((SELECT count(*) FROM employee_reviews) / d.doc_freq) AS tf_idf
FROM c JOIN d USING (word)
