-- One row per non-empty summary token occurrence.
SELECT word, id FROM (SELECT id, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews) WHERE word <> ''
