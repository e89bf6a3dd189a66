-- uses: _inventory_rows
SELECT key, size, lastmodified_ts FROM objects
