-- uses: _inventory_rows
SELECT array_to_string(list_slice(string_split(o.key, '/'), 1, lvl), '/') AS prefix, lvl AS prefix_level,
       count(*) AS objects, CAST(sum(o.size) AS BIGINT) AS inv_total_bytes
FROM objects o, UNNEST(range(1, greatest(len(string_split(o.key, '/')) - 1, 1) + 1)) AS t(lvl)
WHERE o.key IS NOT NULL
GROUP BY 1, 2
