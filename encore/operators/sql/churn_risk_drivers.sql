-- churn_risk_drivers: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT MAX(invoice_date) - INTERVAL 3 MONTH AS cutoff FROM invoice),
line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, quantity FROM invoice_line),
buyer AS (
  SELECT c.customer_id, LOWER(c.country) AS country, COUNT(*) FILTER (invoice_date < cutoff) AS orders,
    DATE_DIFF('day', CAST(MIN(invoice_date) AS DATE), CAST(MAX(invoice_date) FILTER (invoice_date < cutoff) AS DATE)) AS days,
    MAX(invoice_date) < ANY_VALUE(cutoff) AS churned
  FROM store_customer c JOIN invoice USING (customer_id), cutoff
  GROUP BY c.customer_id, c.country HAVING COUNT(*) FILTER (invoice_date < cutoff) > 0),
taste AS (
  SELECT i.customer_id, g.name AS genre,
    ROW_NUMBER() OVER (PARTITION BY i.customer_id ORDER BY SUM(l.quantity) DESC, g.genre_id) AS place
  FROM line l JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) JOIN genre g ON g.genre_id = t.genre_id, cutoff
  WHERE i.invoice_date < cutoff GROUP BY i.customer_id, g.genre_id, g.name),
trait AS (
  SELECT 'country' AS factor, country AS value, churned FROM buyer
  UNION ALL SELECT 'purchase_frequency', CASE WHEN orders <= 2 THEN '1-2' WHEN orders <= 5 THEN '3-5' ELSE '6+' END, churned FROM buyer
  UNION ALL SELECT 'tenure', CASE WHEN days >= 365 THEN 'long-term' ELSE 'short-term' END, churned FROM buyer
  UNION ALL SELECT 'favourite_genre', genre, churned FROM buyer LEFT JOIN taste ON taste.customer_id = buyer.customer_id AND place = 1),
counted AS (
  SELECT factor, value, COUNT(*) AS customers, COUNT(*) FILTER (churned) AS churned, COUNT(*) FILTER (churned) / COUNT(*) AS p
  FROM trait GROUP BY factor, value),
spread AS (
  SELECT *, -(CASE WHEN p > 0 THEN p * LOG2(p) ELSE 0 END + CASE WHEN p < 1 THEN (1 - p) * LOG2(1 - p) ELSE 0 END) AS h FROM counted),
total AS (
  SELECT factor, SUM(churned) / SUM(customers) AS q, SUM(customers * h) / SUM(customers) AS within FROM spread GROUP BY factor)
SELECT factor, value, customers, churned,
  CAST(((20000 * churned + customers) // (2 * customers)) / 100 AS DECIMAL(5, 2)) AS churn_pct,
  ROUND(-(CASE WHEN q > 0 THEN q * LOG2(q) ELSE 0 END + CASE WHEN q < 1 THEN (1 - q) * LOG2(1 - q) ELSE 0 END) - within, 6) AS information_gain
FROM spread JOIN total USING (factor)
