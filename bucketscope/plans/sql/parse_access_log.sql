-- uses: _log_rows
SELECT log_file, line_no,
       CASE WHEN ok THEN m.bucketowner END AS bucketowner, CASE WHEN ok THEN m.bucket_name END AS bucket_name,
       CASE WHEN ok THEN m.requestdatetime END AS requestdatetime, CASE WHEN ok THEN m.remoteip END AS remoteip,
       CASE WHEN ok THEN m.requester END AS requester, CASE WHEN ok THEN m.requestid END AS requestid,
       CASE WHEN ok THEN m.operation END AS operation, CASE WHEN ok THEN m.key END AS key,
       CASE WHEN ok THEN m.request_uri END AS request_uri, CASE WHEN ok THEN m.httpstatus END AS httpstatus,
       CASE WHEN ok THEN m.errorcode END AS errorcode,
       CASE WHEN ok AND regexp_full_match(m.bytessent, '[+-]?[0-9]+') THEN TRY_CAST(m.bytessent AS BIGINT) END AS bytessent,
       CASE WHEN ok AND regexp_full_match(m.objectsize, '[+-]?[0-9]+') THEN TRY_CAST(m.objectsize AS BIGINT) END AS objectsize,
       CASE WHEN ok THEN m.totaltime END AS totaltime, CASE WHEN ok THEN m.turnaroundtime END AS turnaroundtime,
       CASE WHEN ok THEN m.referrer END AS referrer, CASE WHEN ok THEN m.useragent END AS useragent,
       CASE WHEN ok THEN m.versionid END AS versionid,
       CASE WHEN ok AND m.tail <> '' THEN m.hostid END AS hostid, CASE WHEN ok AND m.tail <> '' THEN m.sigv END AS sigv,
       CASE WHEN ok AND m.tail <> '' THEN m.ciphersuite END AS ciphersuite,
       CASE WHEN ok AND m.tail <> '' THEN m.authtype END AS authtype,
       CASE WHEN ok AND m.tail <> '' THEN m.endpoint END AS endpoint,
       CASE WHEN ok AND m.tail <> '' THEN m.tlsversion END AS tlsversion
FROM log_fields
