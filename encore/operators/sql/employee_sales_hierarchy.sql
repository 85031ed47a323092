-- employee_sales_hierarchy: expected result as DuckDB SQL over the raw store tables.
WITH RECURSIVE e AS (
  SELECT DISTINCT employee_id AS emp, reports_to AS mgr FROM employee
  WHERE reports_to IS NOT NULL AND reports_to <> employee_id AND reports_to IN (SELECT employee_id FROM employee)),
up(d, a) AS (SELECT emp, mgr FROM e UNION SELECT up.d, e.mgr FROM up JOIN e ON up.a = e.emp),
pairs AS (SELECT DISTINCT d, a FROM up WHERE d <> a),
spend AS (SELECT customer_id, SUM(total) AS spend FROM invoice GROUP BY customer_id),
own AS (
  SELECT c.support_rep_id AS rep, COUNT(*) AS customers, COALESCE(SUM(s.spend), 0) AS revenue
  FROM store_customer c LEFT JOIN spend s ON c.customer_id = s.customer_id
  WHERE c.support_rep_id IS NOT NULL GROUP BY c.support_rep_id),
below AS (SELECT p.a AS rep, SUM(o.customers) AS customers, SUM(o.revenue) AS revenue
          FROM pairs p JOIN own o ON o.rep = p.d GROUP BY p.a)
SELECT x.employee_id, x.first_name, x.last_name, x.title, COALESCE(x.reports_to, 0) AS reports_to,
  CAST((SELECT COUNT(*) FROM e WHERE e.mgr = x.employee_id) AS BIGINT) AS direct_reports,
  CAST((SELECT COUNT(*) FROM pairs WHERE pairs.a = x.employee_id) AS BIGINT) AS team_size,
  CAST(COALESCE(o.customers, 0) AS BIGINT) AS customers,
  CAST(COALESCE(o.customers, 0) + COALESCE(b.customers, 0) AS BIGINT) AS team_customers,
  CAST(COALESCE(o.revenue, 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COALESCE(o.revenue, 0) + COALESCE(b.revenue, 0) AS DECIMAL(20,2)) AS team_revenue
FROM employee x LEFT JOIN own o ON o.rep = x.employee_id LEFT JOIN below b ON b.rep = x.employee_id
