-- invoice_total_mismatch: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), lt AS (SELECT invoice_id, SUM(amount) AS s FROM lines GROUP BY invoice_id)
SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total, CAST(COALESCE(lt.s, 0) AS DECIMAL(20,2)) AS line_total,
  CAST(i.total - COALESCE(lt.s, 0) AS DECIMAL(21,2)) AS difference
FROM invoice i LEFT JOIN lt ON i.invoice_id = lt.invoice_id
WHERE i.total <> COALESCE(lt.s, 0)
