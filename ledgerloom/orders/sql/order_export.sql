SELECT kind || import_set_no || '.txt' AS file_name, import_set_no,
       string_agg(record || chr(10), '' ORDER BY position) AS content
FROM
${exported_records}
GROUP BY ALL
