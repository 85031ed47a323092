-- store_cleaning_run: expected result as DuckDB SQL over the raw store tables.
SELECT 'store_customer' AS table_name, 'company' AS column_name, COUNT(*) FILTER (WHERE company IS NULL) AS nulls_before, 0 AS nulls_after FROM store_customer
UNION ALL SELECT 'store_customer', 'state', COUNT(*) FILTER (WHERE state IS NULL), 0 FROM store_customer
UNION ALL SELECT 'store_customer', 'phone', COUNT(*) FILTER (WHERE phone IS NULL), 0 FROM store_customer
UNION ALL SELECT 'store_customer', 'fax', COUNT(*) FILTER (WHERE fax IS NULL), 0 FROM store_customer
UNION ALL SELECT 'track', 'composer', COUNT(*) FILTER (WHERE composer IS NULL), 0 FROM track
UNION ALL SELECT 'employee', 'reports_to', COUNT(*) FILTER (WHERE reports_to IS NULL), 0 FROM employee
