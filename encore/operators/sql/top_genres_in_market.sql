-- top_genres_in_market: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line)
SELECT lower(i.billing_country) AS billing_country, g.name AS genre, CAST(SUM(l.amount) AS DECIMAL(20,2)) AS revenue
FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
WHERE lower(i.billing_country) = 'usa'
GROUP BY lower(i.billing_country), g.name
ORDER BY revenue DESC, genre ASC NULLS FIRST LIMIT 10
