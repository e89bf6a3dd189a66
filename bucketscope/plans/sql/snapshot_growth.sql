-- uses: _inventory_rows _snapshots
SELECT s.bucket, s.snapshot_time, coalesce(c.objects, 0) AS objects, coalesce(c.total_bytes, 0) AS total_bytes,
       coalesce(nc.noncurrent_versions, 0) AS noncurrent_versions, coalesce(nc.noncurrent_bytes, 0) AS noncurrent_bytes,
       coalesce(dm.delete_markers, 0) AS delete_markers,
       coalesce(c.total_bytes, 0) - lag(coalesce(c.total_bytes, 0)) OVER (PARTITION BY s.bucket ORDER BY s.snapshot_time, s.manifest_key) AS bytes_change
FROM snapshot_order s
LEFT JOIN (SELECT manifest_key, count(*) AS objects, CAST(sum(TRY_CAST(size_text AS BIGINT)) AS BIGINT) AS total_bytes
           FROM snapshot_current GROUP BY 1) c USING (manifest_key)
LEFT JOIN (SELECT manifest_key, count(*) AS noncurrent_versions, CAST(sum(size) AS BIGINT) AS noncurrent_bytes
           FROM (SELECT manifest_key, key, versionid, first(TRY_CAST(size AS BIGINT) ORDER BY TRY_CAST(size AS BIGINT) NULLS LAST) AS size
                 FROM snapshot_rows WHERE islatest = 'false' AND isdeletemarker = 'false' GROUP BY ALL) GROUP BY 1) nc USING (manifest_key)
LEFT JOIN (SELECT manifest_key, count(DISTINCT (key, versionid)) AS delete_markers
           FROM snapshot_rows WHERE isdeletemarker = 'true' GROUP BY 1) dm USING (manifest_key)
