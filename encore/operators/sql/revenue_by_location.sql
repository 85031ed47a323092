-- revenue_by_location: expected result as DuckDB SQL over the raw store tables.
SELECT lower(billing_country) AS billing_country, billing_state, billing_city, COUNT(*) AS total_invoices,
  CAST(SUM(total) AS DECIMAL(20,2)) AS total_revenue
FROM invoice GROUP BY lower(billing_country), billing_state, billing_city
