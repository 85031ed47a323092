-- monthly_genre_revenue: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month, g.genre_id, g.name AS genre,
  CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.amount) AS DECIMAL(20,2)) AS revenue
FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
GROUP BY 1, g.genre_id, g.name
