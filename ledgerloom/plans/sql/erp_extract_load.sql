SELECT 'po_hdr' AS table_name, count(*) AS row_count, count(DISTINCT po_no) AS key_count,
       max(date_last_modified) AS last_modified FROM po_hdr
UNION ALL SELECT 'po_line', count(*), count(DISTINCT po_no), max(date_last_modified) FROM po_line
UNION ALL SELECT 'receipt_line', count(*), count(DISTINCT receipt_number), max(date_last_modified) FROM receipt_line
UNION ALL SELECT 'apinv_hdr', count(*), count(DISTINCT voucher_no), max(date_last_modified) FROM apinv_hdr
UNION ALL SELECT 'apinv_line', count(*), count(DISTINCT voucher_no), NULL FROM apinv_line
UNION ALL SELECT 'payment_detail', count(*), count(DISTINCT voucher_no), max(date_last_modified) FROM payment_detail
UNION ALL SELECT 'vendor_master', count(*), count(DISTINCT vendor_id), max(date_last_modified) FROM vendor_master
UNION ALL SELECT 'inv_mast', count(*), count(DISTINCT inv_mast_uid), NULL FROM inv_mast
UNION ALL SELECT 'oe_order_line', count(*), count(DISTINCT order_no), NULL FROM oe_order_line
UNION ALL SELECT 'erp_setup', count(*), count(DISTINCT setup_uid), max(date_last_modified) FROM erp_setup
