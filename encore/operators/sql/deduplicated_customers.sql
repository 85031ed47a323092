-- deduplicated_customers: expected result as DuckDB SQL over the raw store tables.
WITH k AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM store_customer),
kept AS (SELECT email_key, MIN(customer_id) AS customer_id FROM k WHERE email_key IS NOT NULL GROUP BY email_key)
SELECT * EXCLUDE (email_key) FROM k
WHERE email_key IS NULL OR customer_id IN (SELECT customer_id FROM kept)
