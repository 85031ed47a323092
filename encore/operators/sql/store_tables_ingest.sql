-- store_tables_ingest: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
ok AS (SELECT * FROM lines l WHERE EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = l.invoice_id)
  AND EXISTS (SELECT 1 FROM track t WHERE t.track_id = l.track_id))
SELECT 'store_customer' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM store_customer
UNION ALL SELECT 'invoice' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM invoice
UNION ALL SELECT 'invoice_line', (SELECT COUNT(*) FROM invoice_line), (SELECT COUNT(*) FROM invoice_line) - (SELECT COUNT(*) FROM lines),
  (SELECT COUNT(*) FROM lines) - (SELECT COUNT(*) FROM ok), (SELECT COUNT(*) FROM ok)
UNION ALL SELECT 'track' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM track
UNION ALL SELECT 'album' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM album
UNION ALL SELECT 'artist' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM artist
UNION ALL SELECT 'genre' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM genre
UNION ALL SELECT 'employee' AS table_name, COUNT(*) AS rows_read, 0 AS copies_dropped, 0 AS rows_quarantined, COUNT(*) AS rows_loaded FROM employee
