-- tenure_cohorts: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
li AS (SELECT invoice_id, COUNT(*) AS n, SUM(quantity) AS q FROM lines GROUP BY invoice_id),
pc AS (
  SELECT i.customer_id, SUM(i.total * GREATEST(COALESCE(li.n, 0), 1)) AS spending, SUM(li.q) AS units,
    MIN(i.invoice_date) AS a, MAX(i.invoice_date) AS b
  FROM invoice i LEFT JOIN li ON i.invoice_id = li.invoice_id GROUP BY i.customer_id),
m AS (
  SELECT *, (year(b) - year(a)) * 12 + month(b) - month(a)
    - CASE WHEN day(b) < day(a) OR (day(b) = day(a) AND CAST(b AS TIME) < CAST(a AS TIME)) THEN 1 ELSE 0 END AS months
  FROM pc),
cat AS (SELECT *, CASE WHEN months > (SELECT AVG(months) FROM m) THEN 'Long-term Customer' ELSE 'Short-term Customer' END AS category FROM m)
SELECT category, CAST(SUM(spending) AS DECIMAL(20,2)) AS total_spending, CAST(SUM(units) AS BIGINT) AS basket_size,
  COUNT(*) AS frequency
FROM cat GROUP BY category
