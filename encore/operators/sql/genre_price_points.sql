-- genre_price_points: expected result as DuckDB SQL over the raw store tables.
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line),
x AS (
  SELECT g.genre_id, g.name AS genre, l.unit_price, COUNT(*) AS lines, SUM(l.quantity) AS units,
    SUM(l.unit_price * l.quantity) AS revenue,
    COALESCE(SUM(l.quantity) FILTER (WHERE l.unit_price < t.unit_price), 0) AS units_below_list
  FROM l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY g.genre_id, g.name, l.unit_price)
SELECT genre_id, genre, unit_price, CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units,
  CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units_below_list AS BIGINT) AS units_below_list,
  CASE WHEN units > 0 THEN CAST(CAST((2 * CAST(units_below_list AS HUGEINT) * 10000 + units) // (2 * units) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) END
    AS pct_units_below_list
FROM x
