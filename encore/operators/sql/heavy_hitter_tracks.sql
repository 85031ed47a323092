-- heavy_hitter_tracks: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), u AS (SELECT track_id, SUM(quantity) AS units FROM lines GROUP BY track_id)
SELECT track_id, CAST(units AS BIGINT) AS units FROM u WHERE units >= 0.01 * (SELECT SUM(units) FROM u)
