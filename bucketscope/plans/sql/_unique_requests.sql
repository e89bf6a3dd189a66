unique_requests AS (
    SELECT * FROM log_requests
    QUALIFY row_number() OVER (PARTITION BY requestid ORDER BY log_file, line_no) = 1
)
