-- repeated_invoice_lines: expected result as DuckDB SQL over the raw store tables.
SELECT invoice_line_id, COUNT(*) AS copies FROM invoice_line GROUP BY invoice_line_id HAVING COUNT(*) > 1
