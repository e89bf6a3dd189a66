-- uses: _inventory_rows _snapshots
SELECT snapshot_bucket AS bucket, split_part(key, '/', 1) AS top_prefix, count(*) AS noncurrent_versions,
       CAST(sum(size) AS BIGINT) AS noncurrent_bytes, min(ts) AS oldest_noncurrent
FROM (SELECT snapshot_bucket, key, versionid, max(TRY_CAST(size AS BIGINT)) AS size, min(TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS ts
      FROM newest_rows WHERE islatest = 'false' AND isdeletemarker = 'false' GROUP BY ALL)
GROUP BY ALL
