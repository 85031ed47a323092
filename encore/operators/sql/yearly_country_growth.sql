-- yearly_country_growth: expected result as DuckDB SQL over the raw store tables.
WITH y AS (SELECT lower(billing_country) AS billing_country, CAST(year(invoice_date) AS INTEGER) AS year, SUM(total) AS revenue
  FROM invoice GROUP BY 1, 2)
SELECT a.billing_country, a.year, CAST(a.revenue AS DECIMAL(20,2)) AS revenue, CAST(b.revenue AS DECIMAL(20,2)) AS previous_revenue,
  CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN
    CAST(sign(a.revenue - b.revenue) * ((20000 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) + CAST(b.revenue * 100 AS HUGEINT))
      // (2 * CAST(b.revenue * 100 AS HUGEINT))) / 100 AS DECIMAL(12,2)) END AS growth_pct
FROM y a LEFT JOIN y b ON a.billing_country IS NOT DISTINCT FROM b.billing_country AND b.year = a.year - 1
