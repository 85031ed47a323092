-- data_quality_scorecard: expected result as DuckDB SQL over the raw store tables.
WITH s AS (
SELECT 'store_customer' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'first_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE first_name IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'last_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE last_name IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'company' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE company IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'city' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE city IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE state IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE country IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'postal_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE postal_code IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'phone' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE phone IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'fax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE fax IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE email IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'store_customer' AS table_name, 'support_rep_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE support_rep_id IS NULL) AS nulls FROM store_customer
UNION ALL SELECT 'invoice' AS table_name, 'invoice_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE invoice_id IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'invoice_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE invoice_date IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'billing_address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE billing_address IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'billing_city' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE billing_city IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'billing_state' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE billing_state IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'billing_country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE billing_country IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'billing_postal_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE billing_postal_code IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice' AS table_name, 'total' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE total IS NULL) AS nulls FROM invoice
UNION ALL SELECT 'invoice_line' AS table_name, 'invoice_line_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE invoice_line_id IS NULL) AS nulls FROM invoice_line
UNION ALL SELECT 'invoice_line' AS table_name, 'invoice_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE invoice_id IS NULL) AS nulls FROM invoice_line
UNION ALL SELECT 'invoice_line' AS table_name, 'track_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE track_id IS NULL) AS nulls FROM invoice_line
UNION ALL SELECT 'invoice_line' AS table_name, 'unit_price' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE unit_price IS NULL) AS nulls FROM invoice_line
UNION ALL SELECT 'invoice_line' AS table_name, 'quantity' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS nulls FROM invoice_line
UNION ALL SELECT 'track' AS table_name, 'track_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE track_id IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'album_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE album_id IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'genre_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE genre_id IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'composer' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE composer IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'milliseconds' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE milliseconds IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'bytes' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE bytes IS NULL) AS nulls FROM track
UNION ALL SELECT 'track' AS table_name, 'unit_price' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE unit_price IS NULL) AS nulls FROM track
UNION ALL SELECT 'album' AS table_name, 'album_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE album_id IS NULL) AS nulls FROM album
UNION ALL SELECT 'album' AS table_name, 'title' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE title IS NULL) AS nulls FROM album
UNION ALL SELECT 'album' AS table_name, 'artist_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE artist_id IS NULL) AS nulls FROM album
UNION ALL SELECT 'artist' AS table_name, 'artist_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE artist_id IS NULL) AS nulls FROM artist
UNION ALL SELECT 'artist' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls FROM artist
UNION ALL SELECT 'genre' AS table_name, 'genre_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE genre_id IS NULL) AS nulls FROM genre
UNION ALL SELECT 'genre' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls FROM genre
UNION ALL SELECT 'employee' AS table_name, 'employee_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE employee_id IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'last_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE last_name IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'first_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE first_name IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'title' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE title IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'reports_to' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE reports_to IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'birth_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE birth_date IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'hire_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hire_date IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'address' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE address IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'city' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE city IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'state' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE state IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE country IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'postal_code' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE postal_code IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'phone' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE phone IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'fax' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE fax IS NULL) AS nulls FROM employee
UNION ALL SELECT 'employee' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE email IS NULL) AS nulls FROM employee)
SELECT table_name, column_name, rows, nulls,
  CASE WHEN rows > 0 THEN CAST(CAST(((20000 * (nulls) + (rows)) // (2 * (rows))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) END AS null_pct
FROM s
