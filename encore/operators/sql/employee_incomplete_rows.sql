-- employee_incomplete_rows: expected result as DuckDB SQL over the raw store tables.
SELECT * FROM employee
WHERE employee_id IS NULL OR last_name IS NULL OR first_name IS NULL OR title IS NULL OR reports_to IS NULL
  OR birth_date IS NULL OR hire_date IS NULL OR address IS NULL OR city IS NULL OR state IS NULL OR country IS NULL
