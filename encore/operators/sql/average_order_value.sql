-- average_order_value: expected result as DuckDB SQL over the raw store tables.
WITH per AS (SELECT customer_id, CAST(SUM(total) * 100 AS HUGEINT) AS cents, COUNT(*) AS n FROM invoice GROUP BY customer_id)
SELECT customer_id, CAST(CAST(((2 * (cents) + (n)) // (2 * (n))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_order_value FROM per
