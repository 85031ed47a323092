-- discount_customer_retention: expected result as DuckDB SQL over the raw store tables.
WITH ordered AS (
  SELECT i.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS place
  FROM invoice i JOIN store_customer USING (customer_id)),
won AS (
  SELECT customer_id, invoice_id, invoice_date, invoice_date + INTERVAL 1 YEAR AS year_end FROM ordered
  WHERE place = 1 AND invoice_date + INTERVAL 1 YEAR <= (SELECT MAX(invoice_date) FROM invoice)),
customer AS (
  SELECT w.customer_id,
    EXISTS (SELECT 1 FROM invoice_line l JOIN track t USING (track_id) WHERE l.invoice_id = w.invoice_id AND l.unit_price < t.unit_price) AS discounted,
    COUNT(o.invoice_id) AS orders, COALESCE(SUM(o.total), 0) AS spend
  FROM won w LEFT JOIN ordered o ON o.customer_id = w.customer_id AND o.place > 1 AND o.invoice_date <= w.year_end
  GROUP BY w.customer_id, w.invoice_id)
SELECT CASE WHEN discounted THEN 'discounted' ELSE 'full price' END AS first_order, COUNT(*) AS customers,
  COUNT(*) FILTER (orders > 0) AS returned,
  CAST(((20000 * COUNT(*) FILTER (orders > 0) + COUNT(*)) // (2 * COUNT(*))) / 100 AS DECIMAL(5, 2)) AS return_pct,
  AVG(orders) AS avg_later_orders, AVG(spend) AS avg_later_spend
FROM customer GROUP BY 1
