-- uses: _inventory_rows _log_rows _prefixes
SELECT prefix, prefix_level, inv_total_bytes FROM prefix_totals
