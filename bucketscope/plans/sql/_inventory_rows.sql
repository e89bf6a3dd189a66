inventory_fields AS (
    -- Each field follows a comma (one is put in front of the line): a quoted body with
    -- backslash escapes, its optional closing quote and any text up to the next comma,
    -- or an unquoted run of non-comma characters.
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"?[^,]*|[^,]*)', 1),
               lambda tok: CASE
                   WHEN NOT starts_with(tok, '"') THEN tok
                   ELSE regexp_replace(regexp_extract(tok, '^"((?:[^"\\]|\\.)*)"?(.*)$', 1), '\\(.)', '\1', 'g')
                        || regexp_extract(tok, '^"((?:[^"\\]|\\.)*)"?(.*)$', 2)
               END
           ) AS v
    FROM inventory_lines
    WHERE line_no > 1
),
inventory_rows AS (
    SELECT file_name, line_no, v[1] AS bucket, v[2] AS key, v[3] AS versionid, v[4] AS islatest,
           v[5] AS isdeletemarker, v[6] AS size, v[7] AS lastmodifieddate, v[8] AS storageclass
    FROM inventory_fields
),
current_rows AS (
    SELECT * FROM inventory_rows WHERE islatest = 'true' AND isdeletemarker = 'false'
),
objects AS (
    SELECT key,
           arg_max_null(TRY_CAST(size AS BIGINT), TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS size,
           max(TRY_CAST(lastmodifieddate AS TIMESTAMP)) AS lastmodified_ts
    FROM current_rows
    GROUP BY key
)
