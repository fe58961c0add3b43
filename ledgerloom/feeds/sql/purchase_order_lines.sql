SELECT l.po_no || ';' || line_no AS external_system_id, l.company_no,
       l.delete_flag IS DISTINCT FROM 'Y' AND cancel_flag IS DISTINCT FROM 'Y' AS is_active,
       complete IS NOT DISTINCT FROM 'Y' AS is_complete,
       cancel_flag IS NOT DISTINCT FROM 'Y' AS is_canceled,
       vouch_completed IS NOT DISTINCT FROM 'Y' AS is_vouch_completed,
       trim(nullif(gl_account_no, ''), ${white_space}) AS gl_account_no,
       trim(nullif(item_id, ''), ${white_space}) AS item_id,
       trim(nullif(item_desc, ''), ${white_space}) AS item_desc,
       trim(nullif(unit_of_measure, ''), ${white_space}) AS unit_of_measure,
       trim(nullif(mfg_part_no, ''), ${white_space}) AS mfg_part_no,
       coalesce(qty_ordered, 0) AS qty_ordered, coalesce(qty_received, 0) AS qty_received,
       coalesce(unit_price, 0) AS unit_price, coalesce(unit_size, unit_quantity) AS unit_size,
       floor(${order_line_value} * 100 + 0.5) / 100 AS amount
FROM po_line l JOIN po_hdr h USING (po_no, company_no)
LEFT JOIN ${item_accounts} a ON a.inv_mast_uid = l.inv_mast_uid AND a.location_id = h.location_id
WHERE h.order_date >= '2020-01-01'
