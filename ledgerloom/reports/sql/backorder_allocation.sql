WITH demand AS (
    SELECT order_no, line_no, inv_mast_uid, location_id, required_date,
           coalesce(qty_ordered, 0) - coalesce(qty_invoiced, 0) - coalesce(qty_canceled, 0) AS wanted,
           sum(wanted) OVER (PARTITION BY inv_mast_uid, location_id
                             ORDER BY required_date NULLS LAST, order_no, line_no) AS wanted_so_far
    FROM ${active_sales_lines} WHERE wanted > 0 AND inv_mast_uid IS NOT NULL AND location_id IS NOT NULL
), supply AS (
    SELECT po_no, company_no, line_no AS po_line_no, inv_mast_uid, location_id, date_due,
           coalesce(qty_ordered, 0) - coalesce(qty_received, 0) AS coming,
           sum(coming) OVER (PARTITION BY inv_mast_uid, location_id
                             ORDER BY date_due NULLS LAST, po_no, company_no, line_no) AS coming_so_far
    FROM ${active_order_lines} JOIN po_hdr h USING (po_no, company_no)
    WHERE coming > 0 AND h.delete_flag IS DISTINCT FROM 'Y' AND h.closed_flag IS DISTINCT FROM 'Y'
), allocations AS (
    SELECT order_no, line_no, po_no, company_no, po_line_no, inv_mast_uid, location_id,
           least(wanted_so_far, coming_so_far) - greatest(wanted_so_far - wanted, coming_so_far - coming) AS quantity,
           date_due::DATE - required_date::DATE AS days
    FROM demand JOIN supply USING (inv_mast_uid, location_id)
    UNION ALL BY NAME
    SELECT order_no, line_no, inv_mast_uid, location_id, least(wanted, wanted_so_far - coalesce(in_all, 0)) AS quantity
    FROM demand LEFT JOIN (SELECT inv_mast_uid, location_id, sum(coming) AS in_all FROM supply GROUP BY ALL)
        USING (inv_mast_uid, location_id)
)
SELECT * EXCLUDE (days), (CASE WHEN days < 0 THEN 0 ELSE days END)::INTEGER AS days_late
FROM allocations WHERE quantity > 0
