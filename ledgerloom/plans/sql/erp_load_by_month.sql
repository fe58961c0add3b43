WITH changes(table_name, changed_at) AS (
    SELECT 'po_hdr', date_last_modified FROM po_hdr
    UNION ALL
    SELECT 'po_line', h.date_last_modified FROM po_line LEFT JOIN po_hdr h USING (po_no, company_no)
    UNION ALL
    SELECT 'receipt_line', date_last_modified FROM receipt_line
    UNION ALL
    SELECT 'apinv_hdr', date_last_modified FROM apinv_hdr
    UNION ALL
    SELECT 'apinv_line', date_last_modified FROM apinv_line LEFT JOIN apinv_hdr USING (voucher_no)
    UNION ALL
    SELECT 'payment_detail', date_last_modified FROM payment_detail
)
SELECT table_name, (100 * year(changed_at) + month(changed_at))::INTEGER AS changed_month, count(*) AS row_count
FROM changes GROUP BY ALL
