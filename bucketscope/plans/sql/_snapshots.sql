manifest_snapshots AS (
    SELECT manifest_key, source_bucket AS bucket,
           strptime(regexp_extract(manifest_key, '(\d{4}-\d{2}-\d{2}T\d{2}-\d{2})Z/manifest\.json$', 1), '%Y-%m-%dT%H-%M') AS snapshot_time
    FROM inventory_manifests
),
snapshot_order AS (
    SELECT *, lag(snapshot_time) OVER (PARTITION BY bucket ORDER BY snapshot_time, manifest_key) AS previous_snapshot_time,
           row_number() OVER (PARTITION BY bucket ORDER BY snapshot_time DESC, manifest_key DESC) AS newest_rank
    FROM manifest_snapshots
),
snapshot_files AS (
    SELECT m.manifest_key, s.bucket AS snapshot_bucket, s.snapshot_time,
           u.f.key AS file_name, u.f.size AS listed_size, u.f.md5_checksum AS listed_md5
    FROM inventory_manifests m JOIN manifest_snapshots s USING (manifest_key), UNNEST(m.files) AS u(f)
),
snapshot_rows AS (
    SELECT r.*, s.manifest_key, s.snapshot_bucket, s.snapshot_time
    FROM inventory_rows r JOIN snapshot_files s USING (file_name)
),
newest_rows AS (
    SELECT * FROM snapshot_rows WHERE manifest_key IN (SELECT manifest_key FROM snapshot_order WHERE newest_rank = 1)
),
snapshot_current AS (
    SELECT manifest_key, snapshot_bucket, snapshot_time, bucket, key,
           arg_max_null(versionid, TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS versionid,
           arg_max_null(size, TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS size_text,
           arg_max_null(lastmodifieddate, TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS lastmodifieddate
    FROM snapshot_rows
    WHERE islatest = 'true' AND isdeletemarker = 'false'
    GROUP BY ALL
)
