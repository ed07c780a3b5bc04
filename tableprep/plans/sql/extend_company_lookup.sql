-- The lookup of older or undated reviews, extended with later companies.
WITH d AS (SELECT company, CASE WHEN regexp_matches(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$') THEN CAST(try_strptime(regexp_replace(dates, '^\s+|\s+$', '', 'g'), '%b %d, %Y') AS DATE) END AS day FROM employee_reviews),
old AS (
  SELECT company, CAST(row_number() OVER (ORDER BY company ASC NULLS LAST) - 1 AS BIGINT) AS id
  FROM (SELECT DISTINCT company FROM d WHERE NOT coalesce(day >= DATE '2017-01-01', false))
),
fresh AS (
  SELECT DISTINCT company FROM d
  WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.company IS NOT DISTINCT FROM d.company)
)
SELECT company, id FROM old
UNION ALL
SELECT company, CAST((SELECT coalesce(max(id) + 1, 0) FROM old) + row_number() OVER (ORDER BY company ASC NULLS LAST) - 1 AS BIGINT)
FROM fresh
