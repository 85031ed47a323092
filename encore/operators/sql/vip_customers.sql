-- vip_customers: expected result as DuckDB SQL over the raw store tables.
WITH b AS (
  SELECT c.customer_id, SUM(i.total) AS total_spending
  FROM store_customer c JOIN invoice i ON c.customer_id = i.customer_id GROUP BY c.customer_id),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_spending, customer_id) AS pos, COUNT(*) OVER () AS n FROM b),
th AS (SELECT total_spending AS t FROM o WHERE pos = CAST(ceil(0.9 * n) AS BIGINT))
SELECT customer_id, CAST(total_spending AS DECIMAL(20,2)) AS total_spending, total_spending >= (SELECT t FROM th) AS is_vip FROM b
