-- uses: _inventory_rows
SELECT split_part(key, '/', 1) AS top_prefix, count(*) AS objects,
       count(*) FILTER (WHERE size < 131072) AS small_objects,
       CAST(coalesce(sum(size) FILTER (WHERE size < 131072), 0) AS BIGINT) AS small_bytes,
       count(*) FILTER (WHERE size < 131072) / count(*) AS small_share
FROM objects
GROUP BY 1
