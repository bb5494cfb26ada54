-- Every record but the header of every delivered file, with its fields still quoted.
WITH files AS (
    SELECT file_name,
           regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM pos_exports
), records AS (
    SELECT file_name, unnest(records[2:]) AS record FROM files
)
SELECT file_name, record, regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1) AS fields
FROM records
