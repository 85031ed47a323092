-- track_pair_affinity: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), b AS (SELECT DISTINCT l.invoice_id, i.customer_id, l.track_id AS item FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id)
SELECT a.item AS track_1, c.item AS track_2, COUNT(DISTINCT a.invoice_id) AS shared_invoices, COUNT(DISTINCT a.customer_id) AS shared_customers
FROM b a JOIN b c ON a.invoice_id = c.invoice_id AND a.item < c.item
GROUP BY 1, 2 ORDER BY shared_invoices DESC, track_1, track_2 LIMIT 20
