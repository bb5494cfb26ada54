SELECT file_name,
       count(record) AS records,
       count(*) FILTER (len(fields) = 36) AS staged,
       count(*) FILTER (len(fields) <> 36) AS quarantined,
       count(*) FILTER (len(fields) = 36 AND fields[1] = '') AS staged_without_id,
       true AS was_read
FROM pos_exports LEFT JOIN delivered_records USING (file_name)
GROUP BY file_name
