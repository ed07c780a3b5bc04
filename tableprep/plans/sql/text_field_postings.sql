-- One row per non-empty token occurrence in the four text fields.
SELECT word, id, field FROM (
  SELECT id, 'summary' AS field, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews
  UNION ALL
  SELECT id, 'pros' AS field, unnest(string_split(coalesce(pros, ''), ' ')) AS word FROM employee_reviews
  UNION ALL
  SELECT id, 'cons' AS field, unnest(string_split(coalesce(cons, ''), ' ')) AS word FROM employee_reviews
  UNION ALL
  SELECT id, 'advice_to_mgmt' AS field, unnest(string_split(coalesce(advice_to_mgmt, ''), ' ')) AS word FROM employee_reviews
) WHERE word <> ''
