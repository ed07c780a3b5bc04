-- Each summary word with the ids of all its occurrences, ascending.
SELECT word, array_to_string(list(CAST(id AS VARCHAR) ORDER BY id), ' ') AS documents
FROM (SELECT id, unnest(string_split(coalesce(summary, ''), ' ')) AS word FROM employee_reviews) WHERE word <> '' GROUP BY word
