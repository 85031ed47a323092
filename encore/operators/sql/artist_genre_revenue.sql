-- artist_genre_revenue: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), home AS (SELECT i.invoice_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id WHERE lower(c.country) = 'usa')
SELECT ar.artist_id, g.genre_id, ar.name AS artist, g.name AS top_genre, CAST(SUM(l.amount) AS DECIMAL(20,2)) AS genre_revenue
FROM lines l JOIN home h ON l.invoice_id = h.invoice_id
JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
JOIN artist ar ON al.artist_id = ar.artist_id JOIN genre g ON t.genre_id = g.genre_id
GROUP BY ar.artist_id, g.genre_id, ar.name, g.name
