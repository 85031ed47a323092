-- customer_profile_360: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice), per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id),
pg AS (SELECT i.customer_id, g.genre_id, g.name, SUM(l.quantity) AS units
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id GROUP BY 1, 2, 3),
fav AS (SELECT customer_id, name, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY units DESC, genre_id) AS r FROM pg),
dg AS (SELECT customer_id, COUNT(*) AS n FROM pg GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(p.orders, 0) AS BIGINT) AS invoices, CAST(p.spend AS DECIMAL(20,2)) AS total_spent,
  p.first_purchase, p.last_purchase,
  CAST(CAST(((2 * (CAST(p.spend * 100 AS HUGEINT)) + (p.orders)) // (2 * (p.orders))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_order_value,
  CAST(COALESCE(dg.n, 0) AS BIGINT) AS distinct_genres, fav.name AS favourite_genre,
  CASE WHEN COALESCE(p.orders, 0) <= 2 AND p.last_purchase <= (SELECT c FROM cutoff) THEN 'high risk'
       WHEN COALESCE(p.orders, 0) <= 5 THEN 'medium risk' ELSE 'low risk' END AS risk_segment,
  COALESCE(p.last_purchase >= (SELECT c FROM cutoff), FALSE) AS is_active
FROM store_customer c LEFT JOIN per p ON c.customer_id = p.customer_id
LEFT JOIN dg ON c.customer_id = dg.customer_id LEFT JOIN fav ON c.customer_id = fav.customer_id AND fav.r = 1
