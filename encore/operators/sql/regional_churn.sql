-- regional_churn: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice), per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id),
cc AS (
  SELECT lower(c.country) AS country, COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE p.last_purchase >= (SELECT c FROM cutoff)) AS active_customers,
    CAST(COALESCE(SUM(p.orders), 0) AS BIGINT) AS total_orders, SUM(p.spend) AS total_revenue
  FROM store_customer c LEFT JOIN per p ON c.customer_id = p.customer_id GROUP BY lower(c.country))
SELECT country, total_customers, active_customers, total_customers - active_customers AS churned_customers,
  total_orders, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
  CASE WHEN total_orders > 0 THEN CAST(CAST(((2 * (CAST(total_revenue * 100 AS HUGEINT)) + (total_orders)) // (2 * (total_orders))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS avg_order_value
FROM cc
