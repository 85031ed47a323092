-- churned_customer_count: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice),
active AS (SELECT DISTINCT customer_id FROM invoice, cutoff WHERE invoice_date >= c)
SELECT COUNT(*) AS churned_customers FROM store_customer WHERE customer_id NOT IN (SELECT customer_id FROM active)
