-- album_add_release_year: expected result as DuckDB SQL over the raw store tables.
SELECT album_id, title, artist_id, CAST(NULL AS INTEGER) AS ReleaseYear FROM album
