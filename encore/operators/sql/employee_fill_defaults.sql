-- employee_fill_defaults: expected result as DuckDB SQL over the raw store tables.
SELECT employee_id, last_name, first_name, title, COALESCE(reports_to, 0) AS reports_to, birth_date, hire_date, address, city,
  state, country, postal_code, phone, fax, email FROM employee
