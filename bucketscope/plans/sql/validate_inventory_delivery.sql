-- uses: _snapshots
SELECT coalesce(l.file_name, d.file_name) AS file_name, l.manifest_key, l.listed_size, l.listed_md5,
       coalesce(d.delivered_lines, 0) AS delivered_lines, coalesce(d.delivered_size, 0) AS delivered_size, d.delivered_md5,
       CASE WHEN l.manifest_key IS NULL THEN 'unlisted'
            WHEN coalesce(d.delivered_lines, 0) = 0 THEN 'missing'
            WHEN l.listed_size <> d.delivered_size THEN 'size_mismatch'
            WHEN l.listed_md5 IS NULL THEN 'unchecked'
            WHEN lower(l.listed_md5) <> d.delivered_md5 THEN 'checksum_mismatch'
            ELSE 'ok' END AS status
FROM (SELECT file_name, arg_min(manifest_key, manifest_key) AS manifest_key, arg_min(listed_size, manifest_key) AS listed_size,
             arg_min(listed_md5, manifest_key) AS listed_md5
      FROM snapshot_files GROUP BY file_name) l
FULL OUTER JOIN (SELECT file_name, count(*) AS delivered_lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS delivered_size,
                        md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS delivered_md5
                 FROM inventory_lines GROUP BY file_name) d USING (file_name)
