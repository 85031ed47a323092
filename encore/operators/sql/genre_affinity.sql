-- genre_affinity: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), b AS (SELECT DISTINCT l.invoice_id, i.customer_id, g.genre_id AS item
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id),
p AS (SELECT a.customer_id, a.item AS g1, c.item AS g2 FROM b a JOIN b c ON a.invoice_id = c.invoice_id AND a.item < c.item)
SELECT n1.name AS genre_1, n2.name AS genre_2, COUNT(DISTINCT p.customer_id) AS shared_customers
FROM p JOIN genre n1 ON p.g1 = n1.genre_id JOIN genre n2 ON p.g2 = n2.genre_id
GROUP BY n1.name, n2.name ORDER BY shared_customers DESC, genre_1 ASC NULLS FIRST, genre_2 ASC NULLS FIRST LIMIT 15
