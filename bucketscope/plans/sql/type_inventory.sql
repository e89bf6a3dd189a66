-- uses: _inventory_rows
SELECT file_name, line_no, key, TRY_CAST(size AS BIGINT) AS size, TRY_CAST(lastmodifieddate AS TIMESTAMP) AS lastmodified_ts
FROM current_rows
