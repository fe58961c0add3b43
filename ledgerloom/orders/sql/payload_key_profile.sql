SELECT level, json_key, holds IS NOT NULL AS known, count(*) AS records, count(*) FILTER (text = '') AS empty_records,
       count(DISTINCT id) AS payloads, min(id) AS first_id
FROM ${sent_values} LEFT JOIN ${request_keys} USING (level, json_key) GROUP BY ALL
