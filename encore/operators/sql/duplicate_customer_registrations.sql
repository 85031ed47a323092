-- duplicate_customer_registrations: expected result as DuckDB SQL over the raw store tables.
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM store_customer),
g AS (SELECT email_key, COUNT(*) AS group_size, MIN(customer_id) AS keep_id FROM k GROUP BY email_key HAVING COUNT(*) > 1)
SELECT k.customer_id, k.email_key, g.group_size, g.keep_id FROM k JOIN g ON k.email_key = g.email_key
