-- market_scorecard: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), cutoff AS (SELECT max(invoice_date) - INTERVAL 3 MONTH AS c FROM invoice), per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id),
cc AS (SELECT lower(c.country) AS country, COUNT(*) AS total_customers,
    COUNT(*) FILTER (WHERE p.last_purchase >= (SELECT c FROM cutoff)) AS active_customers, CAST(SUM(p.spend) AS DECIMAL(20,2)) AS total_revenue
  FROM store_customer c LEFT JOIN per p ON c.customer_id = p.customer_id GROUP BY 1),
gr AS (SELECT lower(c.country) AS country, g.name AS genre, SUM(l.amount) AS rev
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id GROUP BY 1, 2),
top AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY rev DESC, genre ASC NULLS FIRST) AS r FROM gr)
SELECT cc.country, cc.total_customers, cc.active_customers, cc.total_revenue, top.genre AS top_genre,
  CAST(top.rev AS DECIMAL(20,2)) AS top_genre_revenue
FROM cc LEFT JOIN top ON cc.country IS NOT DISTINCT FROM top.country AND top.r = 1
