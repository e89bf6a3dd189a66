-- uses: _inventory_rows _log_rows _prefixes
SELECT prefix, prefix_level, inv_total_bytes, gb AS inv_total_gb, gb * 0.022 AS inv_total_dollar_standard
FROM (SELECT *, CAST(inv_total_bytes AS DOUBLE) / 1073741824.0 AS gb FROM prefix_totals)
WHERE gb * 0.022 >= 10
ORDER BY inv_total_bytes DESC, prefix
