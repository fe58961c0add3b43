WITH tracked AS (
    SELECT import_set_no, nullif(trim(s.job_name, ${white_space}), '') AS job, count(order_no) AS match_count,
           min(order_no) AS order_no, coalesce(len(order_lines), 0)::INTEGER AS staged_lines
    FROM staged_orders s LEFT JOIN ${sales_headers} o
        ON o.customer_id = s.customer_id
       AND trim(o.job_name, ${white_space}) = nullif(trim(s.job_name, ${white_space}), '')
    WHERE trim(exported, ' ') = 'Y' GROUP BY ALL
)
SELECT import_set_no,
       CASE WHEN job IS NULL THEN 'no_reference' WHEN match_count = 0 THEN 'missing' WHEN match_count = 1 THEN 'found'
            ELSE 'ambiguous' END AS outcome,
       match_count, order_no, staged_lines, booked_lines
FROM tracked LEFT JOIN (SELECT order_no, count(line_no) AS booked_lines FROM oe_order_line GROUP BY ALL)
    USING (order_no)
