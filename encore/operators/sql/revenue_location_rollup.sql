-- revenue_location_rollup: expected result as DuckDB SQL over the raw store tables.
SELECT CAST(CASE GROUPING(lower(billing_country), billing_state, billing_city) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
  lower(billing_country) AS billing_country, billing_state, billing_city, COUNT(*) AS total_invoices,
  CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue
FROM invoice GROUP BY ROLLUP (lower(billing_country), billing_state, billing_city)
