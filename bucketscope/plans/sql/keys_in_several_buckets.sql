-- uses: _inventory_rows _bucket_objects
SELECT key, count(*) AS buckets, list_sort(list(bucket)) AS bucket_list, CAST(sum(size) AS BIGINT) AS total_bytes
FROM bucket_objects
GROUP BY key
HAVING count(*) >= 2
