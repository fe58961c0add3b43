WITH open_quantities(inv_mast_uid, location_id, wanted, coming) AS (
    SELECT inv_mast_uid, location_id,
        coalesce(qty_ordered, 0) - coalesce(qty_invoiced, 0) - coalesce(qty_canceled, 0), 0
    FROM ${active_sales_lines}
    UNION ALL
    SELECT inv_mast_uid, location_id, 0, coalesce(qty_ordered, 0) - coalesce(qty_received, 0)
    FROM ${active_order_lines} JOIN po_hdr h USING (po_no, company_no)
    WHERE h.delete_flag IS DISTINCT FROM 'Y' AND h.closed_flag IS DISTINCT FROM 'Y'
)
SELECT inv_mast_uid, location_id, sum(wanted) AS demand, sum(coming) AS supply,
    greatest(demand - supply, 0) AS shortfall
FROM open_quantities WHERE inv_mast_uid IS NOT NULL AND location_id IS NOT NULL AND wanted + coming > 0
GROUP BY inv_mast_uid, location_id
