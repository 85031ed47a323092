-- merged_customer_spend: expected result as DuckDB SQL over the raw store tables.
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM store_customer),
kept AS (SELECT email_key, MIN(customer_id) AS kept_id FROM k WHERE email_key IS NOT NULL GROUP BY email_key),
m AS (SELECT k.customer_id, COALESCE(kept.kept_id, k.customer_id) AS kept_id FROM k LEFT JOIN kept ON k.email_key = kept.email_key),
per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
          MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id),
g AS (
  SELECT m.kept_id, COUNT(*) AS registrations, COUNT(per.orders) AS buying_registrations,
    CAST(COALESCE(SUM(per.orders), 0) AS BIGINT) AS invoices,
    CAST(COALESCE(SUM(per.spend), 0) AS DECIMAL(20,2)) AS total_spend,
    MIN(per.first_purchase) AS first_purchase, MAX(per.last_purchase) AS last_purchase
  FROM m LEFT JOIN per ON m.customer_id = per.customer_id GROUP BY m.kept_id)
SELECT g.kept_id AS customer_id, c.first_name, c.last_name, lower(c.country) AS country, g.registrations,
  g.buying_registrations, g.invoices, g.total_spend, g.first_purchase, g.last_purchase
FROM g JOIN store_customer c ON c.customer_id = g.kept_id
