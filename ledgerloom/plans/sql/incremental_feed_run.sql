WITH candidates(feed, document_id, modified) AS (
    SELECT 'purchase_orders', company_no || ';' || po_no, date_last_modified FROM po_hdr
        WHERE order_date >= '2020-01-01'
    UNION ALL
    SELECT 'vouchers', voucher_no::VARCHAR, date_last_modified FROM apinv_hdr WHERE date_created >= '2020-01-01'
    UNION ALL
    SELECT 'receipts', receipt_number::VARCHAR, date_last_modified FROM ${receipt_rows}
    UNION ALL
    SELECT 'payments', voucher_no::VARCHAR, date_last_modified FROM payment_detail
    WHERE check_date IS NOT NULL AND voucher_no IN (SELECT voucher_no FROM apinv_hdr)
)
SELECT feed, document_id, max(modified) AS changed_at, max(max(modified)) OVER (PARTITION BY feed) AS next_mark
FROM candidates WHERE modified >= '2024-07-01' GROUP BY feed, document_id
