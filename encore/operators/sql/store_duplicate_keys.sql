-- store_duplicate_keys: expected result as DuckDB SQL over the raw store tables.
SELECT 'store_customer' AS table_name, 'customer_id' AS key_column, customer_id AS key_value, COUNT(*) AS copies FROM store_customer GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'invoice', 'invoice_id', invoice_id, COUNT(*) FROM invoice GROUP BY invoice_id HAVING COUNT(*) > 1
UNION ALL SELECT 'invoice_line', 'invoice_line_id', invoice_line_id, COUNT(*) FROM invoice_line GROUP BY invoice_line_id HAVING COUNT(*) > 1
UNION ALL SELECT 'track', 'track_id', track_id, COUNT(*) FROM track GROUP BY track_id HAVING COUNT(*) > 1
UNION ALL SELECT 'album', 'album_id', album_id, COUNT(*) FROM album GROUP BY album_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artist', 'artist_id', artist_id, COUNT(*) FROM artist GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'genre', 'genre_id', genre_id, COUNT(*) FROM genre GROUP BY genre_id HAVING COUNT(*) > 1
UNION ALL SELECT 'employee', 'employee_id', employee_id, COUNT(*) FROM employee GROUP BY employee_id HAVING COUNT(*) > 1
