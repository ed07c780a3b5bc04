-- Rows oversampling adds and the share undersampling keeps, per company.
WITH c AS (SELECT company, count(*) AS n FROM employee_reviews GROUP BY company),
b AS (SELECT max(n) AS mx, min(n) AS mn FROM c)
SELECT company, n, CAST(mx - n AS BIGINT) AS to_add, CAST((mx - n) // n AS BIGINT) AS full_copies,
       ((mx - n) % n) / n AS extra_fraction, mn / n AS keep_fraction
FROM c, b
