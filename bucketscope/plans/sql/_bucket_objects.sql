bucket_objects AS (
    SELECT bucket, key,
           arg_max_null(TRY_CAST(size AS BIGINT), TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS size,
           arg_max_null(storageclass, TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS storageclass,
           max(TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS lastmodified_ts
    FROM current_rows
    GROUP BY bucket, key
)
