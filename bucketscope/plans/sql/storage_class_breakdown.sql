-- uses: _inventory_rows _bucket_objects
SELECT bucket, storage_class, objects, total_bytes,
       CASE WHEN sum(total_bytes) OVER (PARTITION BY bucket) <> 0
            THEN total_bytes / sum(total_bytes) OVER (PARTITION BY bucket) END AS share
FROM (SELECT bucket, storageclass AS storage_class, count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes
      FROM bucket_objects GROUP BY ALL)
