-- The ten most frequent summary words of each company.
WITH t AS (SELECT company, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews),
c AS (SELECT company, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL),
r AS (SELECT company, CAST(row_number() OVER (PARTITION BY company ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
SELECT company, rank, word, n FROM r WHERE rank <= 10
