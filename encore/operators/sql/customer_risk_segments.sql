-- customer_risk_segments: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice), per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.country, CAST(COALESCE(p.orders, 0) AS BIGINT) AS purchase_frequency,
  CAST(p.spend AS DECIMAL(20,2)) AS total_spent, p.last_purchase AS last_purchase_date,
  CASE WHEN COALESCE(p.orders, 0) <= 2 AND p.last_purchase <= (SELECT c FROM cutoff) THEN 'high risk'
       WHEN COALESCE(p.orders, 0) <= 5 THEN 'medium risk' ELSE 'low risk' END AS risk_segment
FROM store_customer c LEFT JOIN per p ON c.customer_id = p.customer_id
