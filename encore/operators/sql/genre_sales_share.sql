-- genre_sales_share: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
per_name AS (
  SELECT g.name AS genre, SUM(l.amount) AS sales
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  WHERE lower(i.billing_country) = 'usa'
  GROUP BY g.name),
tot AS (SELECT CAST(SUM(sales) * 100 AS HUGEINT) AS b FROM per_name)
SELECT genre, CAST(sales AS DECIMAL(20,2)) AS genre_sales,
  CAST(CAST(((20000 * (CAST(sales * 100 AS HUGEINT)) + (b)) // (2 * (b))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS percentage_of_total_sales
FROM per_name, tot
