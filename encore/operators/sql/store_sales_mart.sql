-- store_sales_mart: expected result as DuckDB SQL over the raw store tables.
WITH line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line)
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, c.customer_id IS NOT NULL AS known_customer,
  c.country AS home_country, CASE WHEN c.customer_id IS NOT NULL THEN COALESCE(c.state, 'None') END AS home_state, i.billing_country,
  t.track_id, t.name AS track_name, COALESCE(t.composer, 'Unknown') AS composer,
  al.album_id, al.title AS album_title, ar.artist_id, ar.name AS artist_name, g.genre_id, g.name AS genre_name,
  l.unit_price, l.quantity, CAST(l.unit_price * l.quantity AS DECIMAL(20, 2)) AS amount
FROM line l JOIN invoice i USING (invoice_id) JOIN track t USING (track_id)
LEFT JOIN store_customer c ON c.customer_id = i.customer_id
LEFT JOIN album al ON al.album_id = t.album_id
LEFT JOIN artist ar ON ar.artist_id = al.artist_id
LEFT JOIN genre g ON g.genre_id = t.genre_id
