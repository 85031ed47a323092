-- genre_price_elasticity: expected result as DuckDB SQL over the raw store tables.
WITH line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line),
point AS (
  SELECT g.genre_id, g.name AS genre, l.unit_price, SUM(l.quantity) AS units
  FROM line l JOIN invoice i USING (invoice_id) JOIN track t USING (track_id) JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY ALL)
SELECT genre_id, genre,
  COUNT(*) FILTER (unit_price > 0 AND units > 0) AS price_points,
  CAST(SUM(units) AS BIGINT) AS units_sold,
  CASE WHEN COUNT(*) FILTER (unit_price > 0 AND units > 0) >= 2
    THEN REGR_SLOPE(LN(units), LN(unit_price)) FILTER (unit_price > 0 AND units > 0) END AS elasticity
FROM point GROUP BY genre_id, genre
