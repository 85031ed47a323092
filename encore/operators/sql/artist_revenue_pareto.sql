-- artist_revenue_pareto: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), per AS (SELECT ar.artist_id, ar.name AS artist, SUM(l.amount) AS revenue
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id GROUP BY 1, 2),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, artist_id) AS position,
  SUM(revenue) OVER (ORDER BY revenue DESC, artist_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  SUM(revenue) OVER () AS tot FROM per)
SELECT artist_id, artist, position, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(cum AS DECIMAL(30,2)) AS cumulative_revenue,
  CAST(CAST(((20000 * (CAST(cum * 100 AS HUGEINT)) + (CAST(tot * 100 AS HUGEINT))) // (2 * (CAST(tot * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS cumulative_share_pct
FROM o
