WITH received AS (SELECT upload_id, count(*) AS n, sum(strlen(line))::BIGINT AS b FROM csv_upload_lines GROUP BY upload_id),
ids AS (SELECT upload_id FROM received UNION SELECT upload_id FROM uploads UNION SELECT upload_id FROM upload_controls)
SELECT upload_id, file_name, announced_lines, coalesce(n, 0) AS received_lines, announced_bytes, coalesce(b, 0) AS received_bytes,
  CASE WHEN n IS NULL THEN 'missing'
       WHEN announced_lines IS NULL AND announced_bytes IS NULL THEN 'unannounced'
       WHEN announced_lines > n OR announced_bytes > b THEN 'truncated'
       WHEN announced_lines < n OR announced_bytes < b THEN 'oversized'
       ELSE 'complete' END AS upload_status
FROM ids LEFT JOIN uploads USING (upload_id) LEFT JOIN received USING (upload_id) LEFT JOIN upload_controls USING (upload_id)
