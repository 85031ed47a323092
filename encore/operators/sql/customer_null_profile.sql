-- customer_null_profile: expected result as DuckDB SQL over the raw store tables.
SELECT SUM(CASE WHEN first_name IS NULL THEN 1 ELSE 0 END) AS null_first_name,
  SUM(CASE WHEN last_name IS NULL THEN 1 ELSE 0 END) AS null_last_name,
  SUM(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS null_email,
  SUM(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) AS null_phone,
  SUM(CASE WHEN fax IS NULL THEN 1 ELSE 0 END) AS null_fax,
  SUM(CASE WHEN company IS NULL THEN 1 ELSE 0 END) AS null_company,
  SUM(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS null_state,
  SUM(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS null_country,
  SUM(CASE WHEN address IS NULL THEN 1 ELSE 0 END) AS null_address,
  SUM(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS null_city
FROM store_customer
