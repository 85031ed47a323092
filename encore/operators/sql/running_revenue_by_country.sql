-- running_revenue_by_country: expected result as DuckDB SQL over the raw store tables.
WITH m AS (SELECT lower(billing_country) AS billing_country, CAST(date_trunc('month', invoice_date) AS DATE) AS month, SUM(total) AS revenue
  FROM invoice GROUP BY 1, 2)
SELECT billing_country, month, CAST(revenue AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(revenue) OVER (PARTITION BY billing_country ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS running_revenue
FROM m
