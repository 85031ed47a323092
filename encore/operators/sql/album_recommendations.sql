-- album_recommendations: expected result as DuckDB SQL over the raw store tables.
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity, unit_price * quantity AS amount FROM invoice_line), home AS (SELECT i.invoice_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id WHERE lower(c.country) = 'usa'),
grp AS (
  SELECT al.title AS album_name, ar.name AS artist_name, g.name AS genre_name,
    SUM(i.total) AS total_sales, SUM(l.quantity) AS total_quantity
  FROM lines l JOIN home h ON l.invoice_id = h.invoice_id JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY al.title, ar.name, g.name),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_sales DESC, album_name ASC NULLS FIRST,
    artist_name ASC NULLS FIRST, genre_name ASC NULLS FIRST) AS sales_rank FROM grp)
SELECT album_name, artist_name, genre_name, CAST(total_sales AS DECIMAL(20,2)) AS total_sales,
  CAST(total_quantity AS BIGINT) AS total_quantity, CAST(sales_rank AS INTEGER) AS sales_rank
FROM ranked WHERE sales_rank <= 3
