-- purchase_gap_days: expected result as DuckDB SQL over the raw store tables.
WITH o AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d,
  LAG(CAST(invoice_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS p FROM invoice),
g AS (SELECT customer_id, date_diff('day', p, d) AS gap FROM o)
SELECT customer_id, COUNT(*) AS invoices, CAST(MIN(gap) AS INTEGER) AS min_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days,
  AVG(gap) AS avg_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
