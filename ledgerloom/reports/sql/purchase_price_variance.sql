SELECT receipt_number, po_line_number, l.company_no, vendor_id, unit_price, unit_cost,
       (unit_cost - unit_price)::DOUBLE * coalesce(r.qty_received, 0) * coalesce(r.unit_size, 1)
           / coalesce(nullif(r.pricing_unit_size, 0), 1) AS variance
FROM receipt_line r JOIN (SELECT DISTINCT * FROM po_line) l
    ON r.po_number = l.po_no AND r.po_line_number = l.line_no AND r.inv_mast_uid = l.inv_mast_uid
LEFT JOIN po_hdr h ON h.po_no = l.po_no AND h.company_no = l.company_no
WHERE r.delete_flag = 'N' AND unit_cost <> unit_price
