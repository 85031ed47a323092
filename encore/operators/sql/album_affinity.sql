-- album_affinity: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), b AS (SELECT DISTINCT l.invoice_id, i.customer_id, al.album_id AS item
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id),
p AS (SELECT a.item AS a1, c.item AS a2, COUNT(DISTINCT a.customer_id) AS shared_customers
  FROM b a JOIN b c ON a.invoice_id = c.invoice_id AND a.item < c.item GROUP BY 1, 2
  ORDER BY shared_customers DESC, a1, a2 LIMIT 15)
SELECT p.a1 AS album_1_id, x.title AS album_1, p.a2 AS album_2_id, y.title AS album_2, p.shared_customers
FROM p JOIN album x ON p.a1 = x.album_id JOIN album y ON p.a2 = y.album_id
