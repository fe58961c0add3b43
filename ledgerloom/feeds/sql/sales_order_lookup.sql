WITH requests AS (
    SELECT DISTINCT job_name AS reference,
           CASE WHEN regexp_full_match(job_name, ' *[+-]?[0-9]+ *') THEN try_cast(job_name AS BIGINT) END AS number
    FROM staged_orders WHERE job_name <> ''
), matches AS (
    SELECT reference, 'number' AS matched_by, order_no, status FROM requests JOIN ${sales_headers} ON order_no = number
    UNION ALL
    SELECT reference, 'job_name', order_no, status FROM requests JOIN ${sales_headers} ON job_name = reference
), winners AS (
    SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY reference ORDER BY matched_by DESC, order_no) = 1
)
SELECT r.reference, order_no IS NOT NULL AS found, matched_by, order_no, status
FROM requests r LEFT JOIN winners w ON w.reference = r.reference AND order_no <> 0
