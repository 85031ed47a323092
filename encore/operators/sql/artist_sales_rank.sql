-- artist_sales_rank: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
per AS (
  SELECT ar.artist_id, ar.name AS artist, SUM(l.amount) AS revenue
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY ar.artist_id, ar.name)
SELECT artist_id, artist, CAST(revenue AS DECIMAL(20,2)) AS revenue,
  CAST(RANK() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM per
