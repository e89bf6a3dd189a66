-- uses: _inventory_rows _snapshots
SELECT bucket, count(*) AS snapshots, regr_slope(y, t) AS slope_bytes_per_day,
       regr_intercept(y, t) + regr_slope(y, t) * 90 AS forecast_bytes
FROM (SELECT s.bucket, CAST(coalesce(b.total_bytes, 0) AS DOUBLE) AS y,
             (epoch(s.snapshot_time) - epoch(TIMESTAMP '2027-01-01')) / 86400.0 AS t
      FROM manifest_snapshots s
      LEFT JOIN (SELECT manifest_key, sum(size) AS total_bytes
                 FROM (SELECT manifest_key, key, arg_max_null(TRY_CAST(size_text AS BIGINT), TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS size
                       FROM snapshot_current GROUP BY ALL) GROUP BY 1) b USING (manifest_key))
GROUP BY bucket
