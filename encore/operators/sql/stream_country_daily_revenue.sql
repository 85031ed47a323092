-- stream_country_daily_revenue: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT lower(i.billing_country) AS billing_country, CAST(i.invoice_date AS DATE) AS day, COUNT(DISTINCT i.invoice_id) AS invoices,
  COUNT(*) AS lines, CAST(SUM(l.amount) AS DECIMAL(20,2)) AS revenue
FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id GROUP BY 1, 2
