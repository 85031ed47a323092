-- stream_customer_last_purchase: expected result as DuckDB SQL over the raw store tables.
SELECT customer_id, COUNT(*) AS invoices, CAST(SUM(total) AS DECIMAL(20,2)) AS total_spent, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id
