-- clv_churn_by_location: expected result as DuckDB SQL over the raw store tables.
WITH cust AS (SELECT customer_id, first_name, last_name, COALESCE(company, 'Unknown') AS company, address, city, COALESCE(state, 'None') AS state, country, postal_code, COALESCE(phone, '+0 000 000 0000') AS phone, COALESCE(fax, '+0 000 000 0000') AS fax, email, support_rep_id FROM store_customer), per AS (SELECT customer_id, COUNT(*) AS orders, SUM(total) AS spend, MIN(invoice_date) AS first_purchase,
  MAX(invoice_date) AS last_purchase FROM invoice GROUP BY customer_id),
clv AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customers, c.country, COALESCE(c.state, 'n.a') AS state, c.city,
    CAST(date_diff('day', CAST(p.first_purchase AS DATE), CAST(p.last_purchase AS DATE)) AS INTEGER) AS customer_tenure_days,
    CAST(COALESCE(p.orders, 0) AS BIGINT) AS total_purchases, CAST(p.spend AS DECIMAL(20,2)) AS total_spending,
    CAST(CAST(((2 * (CAST(p.spend * 100 AS HUGEINT)) + (p.orders)) // (2 * (p.orders))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_order_value,
    CASE WHEN date_diff('day', CAST(p.first_purchase AS DATE), CAST(p.last_purchase AS DATE)) >= 365 THEN 'long-term' ELSE 'short-term' END AS customer_segment,
    CASE WHEN p.last_purchase < CAST(current_date - INTERVAL 1 YEAR AS TIMESTAMP) THEN 'churned' ELSE 'active' END AS customer_status,
    CAST(CAST(((2 * (CAST(p.spend * 100 AS HUGEINT) * 365) + (GREATEST(date_diff('day', CAST(p.first_purchase AS DATE), CAST(p.last_purchase AS DATE)), 1))) // (2 * (GREATEST(date_diff('day', CAST(p.first_purchase AS DATE), CAST(p.last_purchase AS DATE)), 1)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS predicted_annual_value,
    CAST(p.spend AS DECIMAL(20,2)) AS lifetime_value
  FROM cust c LEFT JOIN per p ON c.customer_id = p.customer_id)
SELECT lower(country) AS country, state, city, customer_segment, COUNT(*) AS churned_customers,
  AVG(CAST(lifetime_value AS DOUBLE)) AS avg_lifetime_value
FROM clv WHERE customer_status = 'churned' GROUP BY lower(country), state, city, customer_segment
