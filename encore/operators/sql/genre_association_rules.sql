-- genre_association_rules: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), b AS (SELECT DISTINCT l.invoice_id, g.genre_id AS item FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id),
n AS (SELECT COUNT(DISTINCT invoice_id) AS n FROM b),
pg AS (SELECT item, COUNT(*) AS k FROM b GROUP BY item),
bo AS (SELECT a.item AS antecedent_id, c.item AS consequent_id, COUNT(*) AS both_n FROM b a JOIN b c ON a.invoice_id = c.invoice_id AND a.item <> c.item GROUP BY 1, 2)
SELECT bo.antecedent_id, bo.consequent_id, x.name AS antecedent, y.name AS consequent, bo.both_n AS baskets_both,
  bo.both_n / n.n AS support, bo.both_n / pa.k AS confidence, (bo.both_n / pa.k) / (pc.k / n.n) AS lift
FROM bo, n JOIN pg pa ON TRUE JOIN pg pc ON TRUE JOIN genre x ON TRUE JOIN genre y ON TRUE
WHERE pa.item = bo.antecedent_id AND pc.item = bo.consequent_id AND x.genre_id = bo.antecedent_id AND y.genre_id = bo.consequent_id
  AND bo.both_n / n.n >= 0.001
