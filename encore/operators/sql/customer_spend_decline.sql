-- customer_spend_decline: expected result as DuckDB SQL over the raw store tables.
WITH latest AS (SELECT MAX(invoice_date) AS latest FROM invoice),
spend AS (
  SELECT customer_id,
    COALESCE(SUM(total) FILTER (invoice_date > latest - INTERVAL 2 YEAR AND invoice_date <= latest - INTERVAL 1 YEAR), 0) AS previous_spend,
    COALESCE(SUM(total) FILTER (invoice_date > latest - INTERVAL 1 YEAR), 0) AS recent_spend
  FROM invoice, latest GROUP BY customer_id)
SELECT c.customer_id, first_name, last_name, country, previous_spend, recent_spend,
  previous_spend - recent_spend AS decline,
  FLOOR((20000 * CAST(100 * (previous_spend - recent_spend) AS HUGEINT) + CAST(100 * previous_spend AS HUGEINT))
    // (2 * CAST(100 * previous_spend AS HUGEINT))) / 100 AS decline_pct
FROM spend JOIN store_customer c USING (customer_id)
WHERE previous_spend > 0 AND recent_spend < previous_spend
