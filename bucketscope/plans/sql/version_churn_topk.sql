-- uses: _inventory_rows
SELECT CAST(row_number() OVER (ORDER BY versions DESC, bucket, key) AS INTEGER) AS rank, bucket, key, versions, last_modified
FROM (SELECT bucket, key, count(DISTINCT versionid) AS versions, max(lastmodifieddate) AS last_modified
      FROM inventory_rows WHERE isdeletemarker = 'false' AND versionid <> '' GROUP BY bucket, key)
ORDER BY versions DESC, bucket, key
LIMIT 20
