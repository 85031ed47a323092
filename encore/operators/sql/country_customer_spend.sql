-- country_customer_spend: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line),
per AS (
  SELECT i.customer_id, SUM(i.total) AS spent, COUNT(*) AS tracks
  FROM invoice i JOIN lines l ON i.invoice_id = l.invoice_id GROUP BY i.customer_id),
cc AS (
  SELECT lower(c.country) AS country, COUNT(*) AS n, CAST(SUM(p.spent) * 100 AS HUGEINT) AS cents,
    CAST(SUM(p.tracks) * 100 AS HUGEINT) AS tr
  FROM store_customer c JOIN per p ON c.customer_id = p.customer_id GROUP BY lower(c.country))
SELECT country, n AS total_customers,
  CAST(CAST(((2 * (cents) + (n)) // (2 * (n))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_amount_spent_per_customer,
  CAST(CAST(((2 * (tr) + (n)) // (2 * (n))) AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) AS avg_tracks_per_customer
FROM cc
