-- uses: _inventory_rows _log_rows _prefixes
SELECT prefix, prefix_level, inv_total_bytes, gb AS inv_total_gb,
       gb * 0.022 AS inv_total_dollar_standard, gb * 0.0128 AS inv_total_dollar_standard_ia,
       gb * 0.00128 AS inv_total_dollar_glacier_deep_archive, gb * 0.00376 AS inv_total_dollar_glacier_flexible_retrieval,
       gb * 0.0041 AS inv_total_dollar_glacier_instant_retrieval
FROM (SELECT *, CAST(inv_total_bytes AS DOUBLE) / 1073741824.0 AS gb FROM prefix_totals)
