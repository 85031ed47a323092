-- churn_rate: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice),
active AS (SELECT DISTINCT customer_id FROM invoice, cutoff WHERE invoice_date >= c),
n AS (SELECT COUNT(*) AS total_customers,
  COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM active)) AS churned_customers FROM store_customer)
SELECT total_customers, churned_customers,
  CASE WHEN total_customers > 0 THEN CAST(CAST(((20000 * (churned_customers) + (total_customers)) // (2 * (total_customers))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) END AS churn_rate_pct
FROM n
