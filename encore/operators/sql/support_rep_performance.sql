-- support_rep_performance: expected result as DuckDB SQL over the raw store tables.
WITH per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend FROM invoice GROUP BY customer_id),
r AS (
  SELECT c.support_rep_id, COUNT(*) AS customers, COUNT(p.orders) AS buyers, CAST(COALESCE(SUM(p.orders), 0) AS BIGINT) AS invoices,
    SUM(p.spend) AS revenue
  FROM store_customer c LEFT JOIN per p ON c.customer_id = p.customer_id
  WHERE c.support_rep_id IS NOT NULL GROUP BY c.support_rep_id)
SELECT r.support_rep_id, e.first_name, e.last_name, e.title, r.customers, r.buyers, r.invoices,
  CAST(r.revenue AS DECIMAL(20,2)) AS revenue,
  CASE WHEN r.buyers > 0 THEN CAST(CAST(((2 * CAST(r.revenue * 100 AS HUGEINT) + r.buyers) // (2 * r.buyers)) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END AS revenue_per_buyer
FROM r LEFT JOIN employee e ON r.support_rep_id = e.employee_id
