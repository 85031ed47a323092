-- customer_survival_curve: expected result as DuckDB SQL over the raw store tables.
WITH cutoff AS (SELECT MAX(invoice_date) - INTERVAL 3 MONTH AS cutoff FROM invoice),
buyer AS (
  SELECT LOWER(c.country) AS country, c.customer_id,
    DATE_DIFF('day', CAST(MIN(i.invoice_date) AS DATE), CAST(MAX(i.invoice_date) AS DATE)) AS tenure_days,
    MAX(i.invoice_date) >= ANY_VALUE(cutoff) AS active
  FROM store_customer c JOIN invoice i USING (customer_id), cutoff GROUP BY c.country, c.customer_id),
tenure AS (
  SELECT country, tenure_days, COUNT(*) FILTER (NOT active) AS churned, COUNT(*) FILTER (active) AS active
  FROM buyer GROUP BY country, tenure_days),
risk AS (
  SELECT a.country, a.tenure_days, SUM(b.churned + b.active) AS at_risk, ANY_VALUE(a.churned) AS churned, ANY_VALUE(a.active) AS active
  FROM tenure a JOIN tenure b ON a.country IS NOT DISTINCT FROM b.country AND b.tenure_days >= a.tenure_days
  GROUP BY a.country, a.tenure_days)
SELECT country, tenure_days, at_risk, churned, active,
  PRODUCT(1 - churned / at_risk) OVER (PARTITION BY country ORDER BY tenure_days) AS survival
FROM risk
