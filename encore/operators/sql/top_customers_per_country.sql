-- top_customers_per_country: expected result as DuckDB SQL over the raw store tables.
WITH spend AS (SELECT customer_id, SUM(total) AS revenue FROM invoice GROUP BY customer_id),
r AS (
  SELECT c.customer_id, c.first_name, c.last_name, lower(c.country) AS country, s.revenue,
    DENSE_RANK() OVER (PARTITION BY lower(c.country) ORDER BY s.revenue DESC) AS rnk
  FROM store_customer c JOIN spend s ON c.customer_id = s.customer_id)
SELECT customer_id, first_name, last_name, country, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk <= 5
