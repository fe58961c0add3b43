SELECT 'purchase_orders' AS feed, count(*) AS documents FROM po_hdr WHERE order_date >= '2020-01-01'
UNION ALL SELECT 'vouchers', count(*) FROM apinv_hdr WHERE date_created >= '2020-01-01'
UNION ALL SELECT 'payments', count(*) FROM apinv_hdr
          WHERE voucher_no IN (SELECT voucher_no FROM payment_detail WHERE check_date IS NOT NULL)
UNION ALL SELECT 'receipts', count(DISTINCT receipt_number) FROM ${receipt_rows}
UNION ALL SELECT 'suppliers', count(address) FROM vendor_master
          JOIN erp_setup ON kind = 'terms' AND terms_id = default_terms_id
UNION ALL SELECT 'payment_terms', count(DISTINCT nullif(trim(terms_id, ${white_space}), '')) FROM erp_setup
          WHERE kind = 'terms'
