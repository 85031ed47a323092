-- tenure_purchasing_habits: expected result as DuckDB SQL over the raw store tables.
WITH li AS (
  SELECT invoice_id, SUM(quantity) AS q
  FROM (SELECT DISTINCT invoice_line_id, invoice_id, quantity FROM invoice_line) GROUP BY invoice_id),
pc AS (
  SELECT i.customer_id, COUNT(*) AS orders, SUM(i.total) AS spending, COALESCE(SUM(li.q), 0) AS units,
    MIN(i.invoice_date) AS a, MAX(i.invoice_date) AS b
  FROM invoice i LEFT JOIN li ON i.invoice_id = li.invoice_id GROUP BY i.customer_id),
m AS (
  SELECT *, (year(b) - year(a)) * 12 + month(b) - month(a)
    - CASE WHEN day(b) < day(a) OR (day(b) = day(a) AND CAST(b AS TIME) < CAST(a AS TIME)) THEN 1 ELSE 0 END AS months
  FROM pc),
cat AS (SELECT *, CASE WHEN months > (SELECT AVG(months) FROM m) THEN 'Long-term Customer' ELSE 'Short-term Customer' END AS category FROM m)
SELECT category, COUNT(*) AS customers, CAST(SUM(spending) AS DECIMAL(20,2)) AS total_spending,
  SUM(orders) / COUNT(*) AS avg_orders, CAST(SUM(spending) AS DOUBLE) / COUNT(*) AS avg_spent,
  SUM(units) / SUM(orders) AS avg_basket_size
FROM cat GROUP BY category
