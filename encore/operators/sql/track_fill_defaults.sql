-- track_fill_defaults: expected result as DuckDB SQL over the raw store tables.
SELECT track_id, name, album_id, genre_id, COALESCE(composer, 'Unknown') AS composer, milliseconds, bytes, unit_price FROM track
