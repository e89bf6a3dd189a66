-- uses: _inventory_rows _log_rows _prefixes
SELECT prefix, inv_first_ts, inv_latest_ts FROM prefix_totals
