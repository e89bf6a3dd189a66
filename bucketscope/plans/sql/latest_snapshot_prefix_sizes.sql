-- uses: _inventory_rows _snapshots
SELECT array_to_string(list_slice(string_split(key, '/'), 1, lvl), '/') AS prefix, lvl AS prefix_level,
       count(*) AS objects, CAST(sum(size) AS BIGINT) AS inv_total_bytes
FROM (SELECT key, arg_max_null(TRY_CAST(size AS BIGINT), TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS size
      FROM newest_rows WHERE islatest = 'true' AND isdeletemarker = 'false' AND key IS NOT NULL GROUP BY key) o,
     UNNEST(range(1, least(greatest(len(string_split(key, '/')) - 1, 1), 5) + 1)) AS t(lvl)
GROUP BY 1, 2
