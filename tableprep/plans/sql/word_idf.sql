-- Reviews per summary word and the unsmoothed idf.
WITH t AS (SELECT row_number() OVER () AS rid, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews),
d AS (SELECT word, count(DISTINCT rid) AS doc_freq FROM t WHERE word <> '' GROUP BY word)
SELECT word, doc_freq, ln((SELECT count(*) FROM employee_reviews) / doc_freq) AS idf FROM d
