-- uses: _inventory_rows _log_rows _prefixes
SELECT prefix, prefix_level, cost_standard,
       CASE WHEN cost_standard <= best + abs(best) * 1e-9 THEN 'standard'
            WHEN c_ia <= best + abs(best) * 1e-9 THEN 'standard_ia'
            WHEN c_ir <= best + abs(best) * 1e-9 THEN 'glacier_instant_retrieval'
            WHEN c_fr <= best + abs(best) * 1e-9 THEN 'glacier_flexible_retrieval'
            ELSE 'glacier_deep_archive' END AS best_class,
       CASE WHEN cost_standard <= best + abs(best) * 1e-9 THEN cost_standard
            WHEN c_ia <= best + abs(best) * 1e-9 THEN c_ia
            WHEN c_ir <= best + abs(best) * 1e-9 THEN c_ir
            WHEN c_fr <= best + abs(best) * 1e-9 THEN c_fr
            ELSE c_da END AS best_cost,
       cost_standard - CASE WHEN cost_standard <= best + abs(best) * 1e-9 THEN cost_standard
            WHEN c_ia <= best + abs(best) * 1e-9 THEN c_ia
            WHEN c_ir <= best + abs(best) * 1e-9 THEN c_ir
            WHEN c_fr <= best + abs(best) * 1e-9 THEN c_fr
            ELSE c_da END AS saving
FROM (
    SELECT *, least(cost_standard, c_ia, c_ir, c_fr, c_da) AS best
    FROM (
        SELECT t.prefix, t.prefix_level, gb * 0.022 AS cost_standard,
               gb * 0.0128 + rb * 0.01 + u * 0.01 AS c_ia,
               gb * 0.0041 + rb * 0.03 + u * 0.1 AS c_ir,
               gb * 0.00376 + rb * 0.01 + (u * 0.5 + u * 0.01) AS c_fr,
               gb * 0.00128 + rb * 0.02 + (u * 1.0 + u * 0.01) AS c_da
        FROM (SELECT t.prefix, t.prefix_level, CAST(t.inv_total_bytes AS DOUBLE) / 1073741824.0 AS gb,
                     CAST(coalesce(w.op_bytes_30d, 0) AS DOUBLE) / 1073741824.0 AS rb,
                     CAST(coalesce(w.op_count_30d, 0) AS DOUBLE) / 10000.0 AS u
              FROM prefix_totals t LEFT JOIN read_windows w ON w.prefix = t.prefix) t
    )
)
