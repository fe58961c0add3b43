SELECT po_no, company_no, line_no, inv_mast_uid, vendor_id, order_date, unit_price,
       lag(order_date) OVER history AS previous_date, lag(unit_price) OVER history AS previous_price
FROM ${active_order_lines} JOIN po_hdr USING (po_no, company_no)
WHERE inv_mast_uid IS NOT NULL AND unit_price > 0 AND vendor_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY inv_mast_uid, vendor_id, currency_id ORDER BY order_date, po_no, company_no, line_no)
QUALIFY previous_price <> unit_price
