-- late_invoice_restatement: expected result as DuckDB SQL over the raw store tables.
WITH arrived AS (
  SELECT total, CAST(DATE_TRUNC('month', invoice_date) AS DATE) AS month,
    CAST(DATE_TRUNC('month', MAX(invoice_date) OVER (ORDER BY invoice_id)) AS DATE) AS arrival
  FROM invoice)
SELECT month, COUNT(*) AS invoices,
  COALESCE(SUM(total) FILTER (arrival = month), 0) AS revenue_at_month_end,
  COUNT(*) FILTER (arrival > month) AS late_invoices,
  COALESCE(SUM(total) FILTER (arrival > month), 0) AS late_revenue,
  SUM(total) AS final_revenue, MAX(arrival) AS final_since
FROM arrived GROUP BY month
