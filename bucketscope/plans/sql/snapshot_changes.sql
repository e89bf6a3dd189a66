-- uses: _inventory_rows _snapshots
SELECT bucket, snapshot_time, previous_snapshot_time, key, change, old_size, new_size
FROM (
    SELECT coalesce(n.bucket, o.bucket) AS bucket, coalesce(n.snapshot_time, o.next_time) AS snapshot_time,
           coalesce(n.previous_snapshot_time, o.this_time) AS previous_snapshot_time, coalesce(n.key, o.key) AS key,
           CASE WHEN o.key IS NULL THEN 'added'
                WHEN n.key IS NULL THEN 'removed'
                WHEN n.versionid IS DISTINCT FROM o.versionid OR n.size_text IS DISTINCT FROM o.size_text
                     OR n.lastmodifieddate IS DISTINCT FROM o.lastmodifieddate THEN 'modified' END AS change,
           TRY_CAST(o.size_text AS BIGINT) AS old_size, TRY_CAST(n.size_text AS BIGINT) AS new_size
    FROM (SELECT c.*, s.previous_snapshot_time FROM snapshot_current c JOIN snapshot_order s USING (manifest_key)
          WHERE s.previous_snapshot_time IS NOT NULL) n
    FULL OUTER JOIN (
          SELECT c.*, c.snapshot_time AS this_time, s.snapshot_time AS next_time
          FROM snapshot_current c JOIN snapshot_order s
            ON s.bucket = c.snapshot_bucket AND s.previous_snapshot_time = c.snapshot_time) o
      ON n.snapshot_bucket = o.snapshot_bucket AND n.snapshot_time = o.next_time AND n.bucket = o.bucket AND n.key = o.key
)
WHERE change IS NOT NULL
