-- genre_sales_rank: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), home AS (SELECT i.invoice_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id WHERE lower(c.country) = 'usa'),
per AS (
  SELECT g.genre_id, g.name AS genre, SUM(l.quantity) AS units, SUM(l.amount) AS rev
  FROM lines l JOIN home h ON l.invoice_id = h.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY g.genre_id, g.name)
SELECT genre_id, genre, CAST(units AS BIGINT) AS units_sold, CAST(rev AS DECIMAL(20,2)) AS revenue_usd,
  CAST(RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
  CAST(RANK() OVER (ORDER BY units DESC) AS INTEGER) AS units_rank
FROM per
