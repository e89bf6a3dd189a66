-- uses: _inventory_rows _bucket_objects
SELECT bucket, CAST(sum(size) AS BIGINT) AS total_bytes,
       CAST(sum(size) FILTER (WHERE rate IS NOT NULL) AS BIGINT) AS priced_bytes,
       sum(CAST(size AS DOUBLE) / 1073741824.0 * rate) AS actual_dollars,
       CAST(sum(size) AS DOUBLE) / 1073741824.0 * 0.022 AS standard_dollars
FROM (SELECT *, CASE storageclass WHEN 'STANDARD' THEN 0.022 WHEN 'STANDARD_IA' THEN 0.0128 WHEN 'DEEP_ARCHIVE' THEN 0.00128
                 WHEN 'GLACIER' THEN 0.00376 WHEN 'GLACIER_IR' THEN 0.0041 END AS rate FROM bucket_objects)
GROUP BY bucket
