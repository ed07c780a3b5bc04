-- Occurrences and reviews per summary word.
WITH t AS (SELECT row_number() OVER () AS rid, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews)
SELECT word, count(*) AS n, count(DISTINCT rid) AS n_docs FROM t WHERE word <> '' GROUP BY word
