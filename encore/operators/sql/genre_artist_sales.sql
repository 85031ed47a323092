-- genre_artist_sales: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT g.name AS genre, ar.name AS artist, CAST(SUM(l.amount) AS DECIMAL(20,2)) AS sales
FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id
WHERE lower(i.billing_country) = 'usa'
GROUP BY g.name, ar.name
