-- top_artist_main_genre: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), home AS (SELECT i.invoice_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id WHERE lower(c.country) = 'usa'),
top AS (
  SELECT ar.artist_id, SUM(l.amount) AS rev
  FROM lines l JOIN home h ON l.invoice_id = h.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY ar.artist_id ORDER BY rev DESC, ar.artist_id LIMIT 5),
per_genre AS (
  SELECT ar.artist_id, ar.name AS artist, g.genre_id, g.name AS top_genre, SUM(l.amount) AS rev
  FROM lines l JOIN home h ON l.invoice_id = h.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id JOIN genre g ON t.genre_id = g.genre_id
  WHERE ar.artist_id IN (SELECT artist_id FROM top)
  GROUP BY ar.artist_id, ar.name, g.genre_id, g.name)
SELECT artist_id, artist, genre_id, top_genre, CAST(rev AS DECIMAL(20,2)) AS genre_revenue
FROM per_genre p
WHERE rev = (SELECT max(rev) FROM per_genre q WHERE q.artist_id = p.artist_id)
