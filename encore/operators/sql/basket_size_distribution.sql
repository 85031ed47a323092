-- basket_size_distribution: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), pi AS (SELECT invoice_id, COUNT(*) AS n, SUM(quantity) AS q FROM lines GROUP BY invoice_id)
SELECT CAST(COALESCE(pi.n, 0) AS BIGINT) AS lines, COUNT(*) AS invoices, CAST(COALESCE(SUM(pi.q), 0) AS BIGINT) AS units
FROM invoice i LEFT JOIN pi ON i.invoice_id = pi.invoice_id GROUP BY 1
