WITH nested AS (
    SELECT order_no,
           list({line_no: line_no, item_id: item_id, qty_ordered: qty_ordered, qty_invoiced: qty_invoiced,
                 status: CASE WHEN qty_invoiced >= qty_ordered THEN 'Fulfilled'
                              WHEN qty_invoiced > 0 AND qty_invoiced < qty_ordered THEN 'Partially Fulfilled'
                              WHEN line_cancel_flag = 'Y' THEN 'Canceled' WHEN line_delete_flag = 'Y' THEN 'Deleted'
                              WHEN qty_allocated > 0 THEN 'In Progress'
                              WHEN qty_ordered > 0 AND coalesce(qty_allocated, 0) = 0
                                   AND coalesce(qty_invoiced, 0) = 0 AND coalesce(qty_canceled, 0) = 0 THEN 'New'
                              ELSE 'Unknown' END} ORDER BY line_no) AS lines
    FROM oe_order_line JOIN inv_mast USING (inv_mast_uid) WHERE line_no IS NOT NULL GROUP BY ALL
)
SELECT order_no, customer_id, order_date, job_name AS order_ref, status, coalesce(lines, []) AS lines
FROM ${sales_headers} LEFT JOIN nested USING (order_no) WHERE order_no <> 0
