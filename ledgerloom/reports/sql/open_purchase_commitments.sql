SELECT h.company_no, nullif(trim(gl_account_no, ${white_space}), '') AS account, currency_id,
       count(DISTINCT h.po_no) AS open_orders, count(*) AS open_lines,
       sum((coalesce(qty_ordered, 0) - coalesce(qty_received, 0))::DOUBLE * coalesce(unit_size, unit_quantity, 1)
           / coalesce(nullif(pricing_unit_size, 0), 1) * coalesce(unit_price, 0)) AS open_value
FROM ${active_order_lines} l JOIN po_hdr h USING (po_no, company_no)
LEFT JOIN ${item_accounts} a ON a.inv_mast_uid = l.inv_mast_uid AND a.location_id = h.location_id
WHERE order_date >= '2020-01-01' AND h.delete_flag IS DISTINCT FROM 'Y' AND h.closed_flag IS DISTINCT FROM 'Y'
  AND coalesce(qty_ordered, 0) > coalesce(qty_received, 0)
GROUP BY ALL
