-- churned_customer_profile: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice),
lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, quantity FROM invoice_line),
orders AS (
  SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spent, max(invoice_date) >= (SELECT c FROM cutoff) AS active,
    date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS tenure
  FROM invoice GROUP BY customer_id),
units AS (SELECT i.customer_id, SUM(l.quantity) AS units FROM invoice i JOIN lines l USING (invoice_id) GROUP BY ALL),
genres AS (
  SELECT i.customer_id, COUNT(DISTINCT g.genre_id) AS genres
  FROM invoice i JOIN lines l USING (invoice_id) JOIN track t USING (track_id) JOIN genre g ON t.genre_id = g.genre_id GROUP BY ALL)
SELECT CASE WHEN o.active THEN 'active' ELSE 'churned' END AS status, COUNT(*) AS customers, AVG(o.orders) AS avg_orders,
  CAST(SUM(o.spent) AS DOUBLE) / COUNT(*) AS avg_spent, COALESCE(SUM(u.units), 0) / SUM(o.orders) AS avg_basket_size,
  AVG(COALESCE(g.genres, 0)) AS avg_genres, AVG(o.tenure) AS avg_tenure_days
FROM store_customer c JOIN orders o USING (customer_id) LEFT JOIN units u USING (customer_id) LEFT JOIN genres g USING (customer_id)
GROUP BY ALL
