-- uses: _inventory_rows
SELECT key, starts_with(key, '/') AS leading_slash, contains(key, '//') AS empty_segment,
       len(string_split(key, '/')) > 10 AS too_deep, length(key) > 512 AS too_long,
       contains(key, '%') AS escaped, contains(key, ',') OR contains(key, '"') AS comma_or_quote
FROM (SELECT DISTINCT key FROM inventory_rows WHERE key IS NOT NULL)
WHERE starts_with(key, '/') OR contains(key, '//') OR len(string_split(key, '/')) > 10 OR length(key) > 512
   OR contains(key, '%') OR contains(key, ',') OR contains(key, '"')
