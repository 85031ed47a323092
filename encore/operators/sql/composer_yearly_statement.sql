-- composer_yearly_statement: expected result as DuckDB SQL over the raw store tables.
WITH line AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line),
listed AS (
  SELECT track_id, LIST_DISTINCT(LIST_FILTER(LIST_TRANSFORM(STRING_SPLIT(COALESCE(composer, ''), ','), lambda n: REGEXP_REPLACE(n, '^\s+|\s+$', '', 'g')), lambda n: n <> '')) AS names
  FROM track),
credit AS (SELECT track_id, CASE WHEN LEN(names) = 0 THEN ['Unknown'] ELSE names END AS names FROM listed),
sale AS (
  SELECT l.track_id, YEAR(i.invoice_date) AS year, l.quantity, l.unit_price * l.quantity / LEN(c.names) AS share, UNNEST(c.names) AS composer
  FROM line l JOIN invoice i USING (invoice_id) JOIN credit c USING (track_id))
SELECT composer, year, COUNT(DISTINCT track_id) AS tracks, CAST(SUM(quantity) AS BIGINT) AS units, SUM(share) AS revenue
FROM sale GROUP BY composer, year
