-- top_track_per_customer: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
per AS (
  SELECT c.customer_id, t.name AS track, SUM(l.quantity) AS purchases
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id JOIN track t ON l.track_id = t.track_id
  GROUP BY c.customer_id, t.name),
r AS (SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY purchases DESC) AS rnk FROM per)
SELECT customer_id, track, CAST(purchases AS BIGINT) AS purchases, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk = 1
