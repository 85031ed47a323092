-- track_duration_profile: expected result as DuckDB SQL over the raw store tables.
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line),
sold AS (
  SELECT l.track_id, SUM(l.quantity) AS units, SUM(l.unit_price * l.quantity) AS revenue
  FROM l JOIN invoice i ON l.invoice_id = i.invoice_id GROUP BY l.track_id),
bands AS (
  SELECT * FROM (VALUES (0, 'under 2 min'), (2, '2-4 min'), (4, '4-6 min'), (6, '6-10 min'),
    (10, '10-30 min'), (30, '30 min and over')) AS b(min_minutes, duration_band)),
t AS (
  SELECT track_id, CASE WHEN milliseconds >= 1800000 THEN 30 WHEN milliseconds >= 600000 THEN 10
    WHEN milliseconds >= 360000 THEN 6 WHEN milliseconds >= 240000 THEN 4 WHEN milliseconds >= 120000 THEN 2
    WHEN milliseconds >= 0 THEN 0 END AS min_minutes
  FROM track),
g AS (
  SELECT t.min_minutes, COUNT(*) AS tracks, COUNT(s.units) AS tracks_sold,
    CAST(COALESCE(SUM(s.units), 0) AS BIGINT) AS units, CAST(COALESCE(SUM(s.revenue), 0) AS DECIMAL(20,2)) AS revenue
  FROM t LEFT JOIN sold s ON t.track_id = s.track_id GROUP BY t.min_minutes)
SELECT b.duration_band, g.min_minutes, g.tracks, g.tracks_sold, g.units, g.revenue
FROM g LEFT JOIN bands b ON g.min_minutes = b.min_minutes
