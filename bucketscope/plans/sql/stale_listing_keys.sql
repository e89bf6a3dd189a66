-- uses: _inventory_rows _snapshots
SELECT key, size, lastmodified_ts FROM objects
WHERE key NOT IN (SELECT key FROM newest_rows WHERE islatest = 'true' AND isdeletemarker = 'false' AND key IS NOT NULL)
