-- multi_genre_customers: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT c.customer_id, COUNT(DISTINCT g.genre_id) AS genres_purchased
FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN store_customer c ON i.customer_id = c.customer_id
JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
GROUP BY c.customer_id HAVING COUNT(DISTINCT g.genre_id) >= 3
