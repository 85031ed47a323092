-- customer_fill_defaults: expected result as DuckDB SQL over the raw store tables.
WITH cust AS (SELECT customer_id, first_name, last_name, COALESCE(company, 'Unknown') AS company, address, city, COALESCE(state, 'None') AS state, country, postal_code, COALESCE(phone, '+0 000 000 0000') AS phone, COALESCE(fax, '+0 000 000 0000') AS fax, email, support_rep_id FROM store_customer)
SELECT * FROM cust
