-- referential_integrity_report: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT 'invoice' AS child_table, 'customer_id' AS child_column, 'store_customer' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.customer_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_customer p WHERE p.customer_id = x.customer_id)) AS dangling
FROM invoice x
UNION ALL SELECT 'invoice_line' AS child_table, 'invoice_id' AS child_column, 'invoice' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.invoice_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = x.invoice_id)) AS dangling
FROM lines x
UNION ALL SELECT 'invoice_line' AS child_table, 'track_id' AS child_column, 'track' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.track_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.track_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track p WHERE p.track_id = x.track_id)) AS dangling
FROM lines x
UNION ALL SELECT 'track' AS child_table, 'album_id' AS child_column, 'album' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.album_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album p WHERE p.album_id = x.album_id)) AS dangling
FROM track x
UNION ALL SELECT 'track' AS child_table, 'genre_id' AS child_column, 'genre' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.genre_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.genre_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM genre p WHERE p.genre_id = x.genre_id)) AS dangling
FROM track x
UNION ALL SELECT 'album' AS child_table, 'artist_id' AS child_column, 'artist' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.artist_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist p WHERE p.artist_id = x.artist_id)) AS dangling
FROM album x
UNION ALL SELECT 'store_customer' AS child_table, 'support_rep_id' AS child_column, 'employee' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.support_rep_id IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.support_rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.support_rep_id)) AS dangling
FROM store_customer x
UNION ALL SELECT 'employee' AS child_table, 'reports_to' AS child_column, 'employee' AS parent_table, COUNT(*) AS rows_checked,
  COUNT(*) FILTER (WHERE x.reports_to IS NULL) AS null_refs,
  COUNT(*) FILTER (WHERE x.reports_to IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = x.reports_to)) AS dangling
FROM employee x
