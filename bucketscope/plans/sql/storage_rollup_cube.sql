-- uses: _inventory_rows _bucket_objects
SELECT CAST(CASE grouping(bucket, storageclass, split_part(key, '/', 1)) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       bucket, storageclass AS storage_class, split_part(key, '/', 1) AS top_prefix, count(*) AS objects,
       CAST(sum(size) AS BIGINT) AS total_bytes
FROM bucket_objects
GROUP BY ROLLUP (bucket, storageclass, split_part(key, '/', 1))
