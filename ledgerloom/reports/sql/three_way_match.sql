SELECT l.po_no, l.company_no, l.line_no, coalesce(qty_ordered, 0) AS ordered,
       coalesce(sum(r.qty_received), 0) AS received, coalesce(sum(billed), 0) AS invoiced,
       CASE WHEN invoiced > received THEN 'over_invoiced' WHEN received > ordered AND received > 0 THEN 'over_received'
            WHEN invoiced < received THEN 'awaiting_invoice' WHEN received <> ordered THEN 'awaiting_goods'
            ELSE 'matched' END AS status
FROM ${active_order_lines} l LEFT JOIN ${billed_receipts} r
    ON r.po_number = l.po_no AND r.po_line_number = l.line_no AND r.inv_mast_uid = l.inv_mast_uid
GROUP BY l.po_no, l.company_no, l.line_no, qty_ordered
