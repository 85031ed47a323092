-- genre_market_comparison: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
per AS (
  SELECT g.name AS genre,
    COALESCE(SUM(CASE WHEN lower(i.billing_country) = 'usa' THEN l.amount END), 0) AS m,
    COALESCE(SUM(CASE WHEN lower(i.billing_country) <> 'usa' THEN l.amount END), 0) AS o
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country IS NOT NULL
  GROUP BY g.name)
SELECT genre, CAST(m AS DECIMAL(20,2)) AS market_revenue, CAST(o AS DECIMAL(20,2)) AS other_revenue,
  CAST(RANK() OVER (ORDER BY m DESC) AS INTEGER) AS market_rank,
  CAST(RANK() OVER (ORDER BY o DESC) AS INTEGER) AS other_rank
FROM per
