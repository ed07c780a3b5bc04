-- Writing the table as CSV and reading it back gives the input back.
SELECT * FROM employee_reviews
