WITH totals(collection, documents, lines, last_document) AS (
    SELECT 'purchase_orders', count(*), sum(len(lines)),
           last(po_no || ';' || company_no ORDER BY order_date DESC, po_no DESC, company_no)
    FROM $(purchase_order_feed)
    UNION ALL
    SELECT 'vouchers', count(*), sum(len(details)), max(voucher_no)::VARCHAR FROM $(voucher_feed)
    UNION ALL
    SELECT 'payments', count(DISTINCT voucher_no), sum(1),
           last(voucher_no ORDER BY invoice_date DESC NULLS LAST, voucher_no)::VARCHAR
    FROM payment_detail JOIN apinv_hdr USING (voucher_no) WHERE check_date IS NOT NULL
    UNION ALL
    SELECT 'receipts', count(*), sum(len(lines)), max(receipt_number)::VARCHAR FROM $(receipt_feed)
    UNION ALL
    SELECT 'suppliers', count(*), NULL, last(vendor_id || ';' || company_id ORDER BY vendor_id, company_id)
    FROM vendor_master JOIN erp_setup ON kind = 'terms' AND terms_id = default_terms_id WHERE address IS NOT NULL
    UNION ALL
    SELECT 'sales_orders', count(*), sum(len(lines)), max(order_no)::VARCHAR FROM $(sales_order_status_feed)
    UNION ALL
    SELECT 'items', count(*), NULL, last(inv_mast_uid ORDER BY item_id NULLS FIRST, inv_mast_uid)::VARCHAR FROM inv_mast
)
SELECT * REPLACE (lines::BIGINT AS lines) FROM totals
