-- uses: _inventory_rows
SELECT CASE WHEN lastmodified_ts <= TIMESTAMP '2027-01-01' - INTERVAL 730 DAY THEN 'ge_2y'
            WHEN lastmodified_ts <= TIMESTAMP '2027-01-01' - INTERVAL 365 DAY THEN '1_2y'
            WHEN lastmodified_ts <= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY THEN '90_365d'
            WHEN lastmodified_ts <= TIMESTAMP '2027-01-01' - INTERVAL 30 DAY THEN '30_90d'
            ELSE 'lt_30d' END AS age_band,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS total_bytes
FROM objects
WHERE lastmodified_ts IS NOT NULL
GROUP BY 1
