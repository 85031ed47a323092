-- cohort_retention: expected result as DuckDB SQL over the raw store tables.
WITH cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM invoice),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM cm GROUP BY customer_id),
x AS (SELECT f.cohort_month, CAST((year(cm.month) - year(f.cohort_month)) * 12 + month(cm.month) - month(f.cohort_month) AS INTEGER) AS months_since, cm.customer_id
  FROM cm JOIN f ON cm.customer_id = f.customer_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (SELECT cohort_month, months_since, COUNT(*) AS active_customers FROM x GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, sz.cohort_size, a.active_customers,
  CAST(CAST(((20000 * (a.active_customers) + (sz.cohort_size)) // (2 * (sz.cohort_size))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM a JOIN sz ON a.cohort_month = sz.cohort_month
