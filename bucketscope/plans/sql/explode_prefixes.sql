-- uses: _inventory_rows _log_rows _prefixes
SELECT key, prefix_level, prefix FROM object_prefixes
