-- vip_campaign_list: expected result as DuckDB SQL over the raw store tables.
WITH line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, quantity FROM invoice_line),
person AS (
  SELECT customer_id, MIN(customer_id) OVER (PARTITION BY COALESCE(LOWER(REGEXP_REPLACE(email, '^\s+|\s+$', '', 'g')), CAST(customer_id AS VARCHAR))) AS person_id
  FROM store_customer),
spending AS (
  SELECT person_id, SUM(total) AS total_spending, ROW_NUMBER() OVER (ORDER BY SUM(total), person_id) AS position
  FROM invoice JOIN person USING (customer_id) GROUP BY person_id),
vip AS (
  SELECT person_id, total_spending FROM spending
  WHERE total_spending >= (SELECT total_spending FROM spending WHERE position = (SELECT CAST(CEIL(CAST(0.9 AS DECIMAL(3, 1)) * COUNT(*)) AS BIGINT) FROM spending))),
sold AS (
  SELECT t.genre_id, t.album_id, SUM(l.quantity) AS units
  FROM line l JOIN invoice USING (invoice_id) JOIN track t USING (track_id) JOIN genre USING (genre_id) JOIN album USING (album_id)
  GROUP BY t.genre_id, t.album_id HAVING SUM(l.quantity) > 0),
bought AS (
  SELECT v.person_id, t.genre_id, t.album_id, SUM(l.quantity) AS units
  FROM vip v JOIN person USING (person_id) JOIN invoice USING (customer_id) JOIN line l USING (invoice_id) JOIN track t USING (track_id)
  GROUP BY v.person_id, t.genre_id, t.album_id),
favourite AS (
  SELECT person_id, genre_id, name,
    ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY SUM(units) DESC, genre_id) AS place
  FROM bought JOIN genre USING (genre_id) GROUP BY person_id, genre_id, name),
offer AS (
  SELECT f.person_id, s.album_id, ROW_NUMBER() OVER (PARTITION BY f.person_id ORDER BY s.units DESC, s.album_id) AS place
  FROM favourite f JOIN sold s USING (genre_id)
  WHERE f.place = 1 AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.person_id = f.person_id AND b.album_id = s.album_id))
SELECT v.person_id AS customer_id, first_name, last_name, email, total_spending,
  f.genre_id AS favourite_genre_id, f.name AS favourite_genre, o.album_id, a.title AS album_title
FROM vip v JOIN store_customer c ON c.customer_id = v.person_id
LEFT JOIN favourite f ON f.person_id = v.person_id AND f.place = 1
LEFT JOIN offer o ON o.person_id = v.person_id AND o.place = 1
LEFT JOIN album a ON a.album_id = o.album_id
