-- track_null_profile: expected result as DuckDB SQL over the raw store tables.
SELECT SUM(CASE WHEN composer IS NULL THEN 1 ELSE 0 END) AS null_composer,
  SUM(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END) AS null_album_id,
  SUM(CASE WHEN genre_id IS NULL THEN 1 ELSE 0 END) AS null_genre_id,
  SUM(CASE WHEN milliseconds IS NULL THEN 1 ELSE 0 END) AS null_milliseconds
FROM track
