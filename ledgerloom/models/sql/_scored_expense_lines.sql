(SELECT voucher_no, description, purchase_account FROM apinv_line JOIN apinv_hdr USING (voucher_no)
 WHERE po_no IS NULL AND purchase_account IS NOT NULL AND date_created >= '2024-01-01')
