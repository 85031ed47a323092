-- new_vs_returning_revenue: expected result as DuckDB SQL over the raw store tables.
WITH f AS (SELECT customer_id, CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS fm FROM invoice GROUP BY customer_id),
i AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, i.customer_id, total, f.fm FROM invoice i JOIN f ON i.customer_id = f.customer_id)
SELECT month, COUNT(DISTINCT CASE WHEN fm = month THEN customer_id END) AS new_customers,
  COUNT(DISTINCT CASE WHEN fm < month THEN customer_id END) AS returning_customers,
  CAST(COALESCE(SUM(CASE WHEN fm = month THEN total END), 0) AS DECIMAL(20,2)) AS new_revenue,
  CAST(COALESCE(SUM(CASE WHEN fm < month THEN total END), 0) AS DECIMAL(20,2)) AS returning_revenue
FROM i GROUP BY month
