-- deduplicate_invoice_lines: expected result as DuckDB SQL over the raw store tables.
SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line
