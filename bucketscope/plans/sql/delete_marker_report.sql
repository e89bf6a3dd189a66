-- uses: _inventory_rows _snapshots
SELECT s.bucket, coalesce(m.latest_markers, 0) AS latest_markers, coalesce(m.expired_markers, 0) AS expired_markers,
       coalesce(h.hidden_bytes, 0) AS hidden_bytes
FROM (SELECT bucket FROM snapshot_order WHERE newest_rank = 1) s
LEFT JOIN (SELECT snapshot_bucket AS bucket, count(*) AS latest_markers, count(*) FILTER (WHERE NOT has_data) AS expired_markers
           FROM (SELECT snapshot_bucket, key, bool_or(isdeletemarker = 'false') AS has_data,
                        bool_or(isdeletemarker = 'true' AND islatest = 'true') AS marker
                 FROM newest_rows GROUP BY ALL) WHERE marker GROUP BY 1) m USING (bucket)
LEFT JOIN (SELECT snapshot_bucket AS bucket, CAST(sum(size) AS BIGINT) AS hidden_bytes
           FROM (SELECT r.snapshot_bucket, r.key, r.versionid, max(TRY_CAST(r.size AS BIGINT)) AS size
                 FROM newest_rows r
                 WHERE r.isdeletemarker = 'false' AND (r.snapshot_bucket, r.key) IN (
                       SELECT (snapshot_bucket, key) FROM newest_rows WHERE isdeletemarker = 'true' AND islatest = 'true')
                 GROUP BY ALL) GROUP BY 1) h USING (bucket)
