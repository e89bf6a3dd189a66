-- uses: _inventory_rows _snapshots
SELECT f.file_name, f.line_no, s.snapshot_time, f.v[1] AS bucket, f.v[2] AS key,
       CASE WHEN f.v[3] <> '' THEN f.v[3] END AS versionid,
       f.v[4] = 'true' AS is_latest, f.v[5] = 'true' AS is_delete_marker,
       CASE WHEN f.v[6] <> '' THEN TRY_CAST(f.v[6] AS BIGINT) END AS size,
       TRY_CAST(f.v[7] AS TIMESTAMP) AS last_modified,
       CASE WHEN f.v[8] <> '' THEN f.v[8] END AS storage_class
FROM inventory_fields f JOIN snapshot_files s USING (file_name)
WHERE len(f.v) = 8
  AND f.v[4] IN ('true', 'false') AND f.v[5] IN ('true', 'false')
  AND CASE WHEN f.v[5] = 'true' THEN f.v[6] = '' ELSE regexp_full_match(f.v[6], '[0-9]+') END
  AND regexp_full_match(f.v[7], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
  AND TRY_CAST(f.v[7] AS TIMESTAMP) IS NOT NULL
