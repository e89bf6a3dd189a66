log_fields AS (
    SELECT log_file, line_no,
           regexp_extract(line,
               '(?s)^([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*"|-) (-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*"|-) ([^ ]*)( ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?.*$',
               ['bucketowner', 'bucket_name', 'requestdatetime', 'remoteip', 'requester', 'requestid', 'operation',
                'key', 'request_uri', 'httpstatus', 'errorcode', 'bytessent', 'objectsize', 'totaltime',
                'turnaroundtime', 'referrer', 'useragent', 'versionid', 'tail', 'hostid', 'sigv', 'ciphersuite',
                'authtype', 'endpoint', 'tlsversion']) AS m,
           regexp_full_match(line, '(?s)^([^ ]*) ([^ ]*) \[(.*?)\] ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*"|-) (-|[0-9]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ("[^"]*"|-) ([^ ]*)( ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*))?.*$') AS ok
    FROM access_lines
),
log_requests AS (
    SELECT log_file, line_no, m.*,
           try_strptime(substr(m.requestdatetime, 1, length(m.requestdatetime) - 6), '%d/%b/%Y:%H:%M:%S') AS request_ts
    FROM log_fields
    WHERE ok
),
read_rows AS (
    SELECT log_file, line_no, request_ts AS log_ts, operation, key
    FROM log_requests
    WHERE key IS NOT NULL AND key <> '' AND regexp_matches(operation, '(?i)get')
)
