-- customer_rfm_scores: expected result as DuckDB SQL over the raw store tables.
WITH b AS (SELECT c.customer_id, date_diff('day', CAST(MAX(i.invoice_date) AS DATE), (SELECT CAST(MAX(invoice_date) AS DATE) FROM invoice)) AS recency_days,
  COUNT(*) AS frequency, SUM(i.total) AS monetary
  FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id GROUP BY c.customer_id)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, frequency, CAST(monetary AS DECIMAL(20,2)) AS monetary,
  CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
  CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
  CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM b
