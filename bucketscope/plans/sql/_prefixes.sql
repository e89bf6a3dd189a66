object_prefixes AS (
    -- Levels 1 .. min(max(n - 1, 1), 5) of a key with n '/'-separated segments.
    SELECT o.key, o.size, o.lastmodified_ts, lvl AS prefix_level,
           array_to_string(list_slice(string_split(o.key, '/'), 1, lvl), '/') AS prefix
    FROM objects o, UNNEST(range(1, least(greatest(len(string_split(o.key, '/')) - 1, 1), 5) + 1)) AS t(lvl)
    WHERE o.key IS NOT NULL
),
read_prefixes AS (
    SELECT r.log_ts, o.size, lvl AS prefix_level,
           array_to_string(list_slice(string_split(o.key, '/'), 1, lvl), '/') AS prefix
    FROM read_rows r
    JOIN objects o ON o.key = r.key,
    UNNEST(range(1, least(greatest(len(string_split(o.key, '/')) - 1, 1), 5) + 1)) AS t(lvl)
),
read_windows AS (
    SELECT prefix,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 1 DAY) AS op_count_1d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY) AS op_count_7d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 14 DAY) AS op_count_14d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 21 DAY) AS op_count_21d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 30 DAY) AS op_count_30d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 60 DAY) AS op_count_60d,
           count(*) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY) AS op_count_90d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 1 DAY), 0) AS BIGINT) AS op_bytes_1d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY), 0) AS BIGINT) AS op_bytes_7d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 14 DAY), 0) AS BIGINT) AS op_bytes_14d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 21 DAY), 0) AS BIGINT) AS op_bytes_21d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 30 DAY), 0) AS BIGINT) AS op_bytes_30d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 60 DAY), 0) AS BIGINT) AS op_bytes_60d,
           CAST(coalesce(sum(size) FILTER (WHERE log_ts >= TIMESTAMP '2027-01-01' - INTERVAL 90 DAY), 0) AS BIGINT) AS op_bytes_90d,
           min(log_ts) AS first_log_ts,
           max(log_ts) AS latest_log_ts
    FROM read_prefixes
    GROUP BY prefix
),
prefix_totals AS (
    SELECT prefix, prefix_level, CAST(sum(size) AS BIGINT) AS inv_total_bytes,
           min(lastmodified_ts) AS inv_first_ts, max(lastmodified_ts) AS inv_latest_ts
    FROM object_prefixes
    GROUP BY prefix, prefix_level
)
