-- Export lines with every pair of adjacent double quotes removed.
SELECT file, line_no, replace(value, '""', '') AS value FROM review_lines
