(SELECT r.*, h.company_no, h.location_id, i.item_id, i.item_desc
 FROM receipt_line r JOIN po_hdr h ON h.po_no = r.po_number JOIN inv_mast i ON i.inv_mast_uid = r.inv_mast_uid
 WHERE r.delete_flag = 'N' AND r.date_created >= '2020-01-01')
