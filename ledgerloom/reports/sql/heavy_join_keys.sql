WITH keys(table_name, column_name, value) AS (
    SELECT 'po_hdr', 'vendor_id', vendor_id FROM po_hdr
    UNION ALL
    SELECT 'po_line', unnest(['po_no', 'inv_mast_uid']), unnest([po_no, inv_mast_uid]) FROM po_line
    UNION ALL
    SELECT 'receipt_line', unnest(['receipt_number', 'po_number', 'inv_mast_uid']),
           unnest([receipt_number, po_number, inv_mast_uid])
    FROM receipt_line
    UNION ALL
    SELECT 'apinv_hdr', unnest(['vendor_id', 'po_no']), unnest([vendor_id, po_no]) FROM apinv_hdr
    UNION ALL
    SELECT 'apinv_line', unnest(['voucher_no', 'receipt_number']), unnest([voucher_no, receipt_number]) FROM apinv_line
    UNION ALL
    SELECT 'payment_detail', 'voucher_no', voucher_no FROM payment_detail
    UNION ALL
    SELECT 'oe_order_line', unnest(['order_no', 'customer_id', 'inv_mast_uid']),
           unnest([order_no, customer_id, inv_mast_uid])
    FROM oe_order_line
), counts AS (
    SELECT *, sum(row_count) OVER (PARTITION BY table_name, column_name) AS table_rows
    FROM (SELECT *, count(*) AS row_count FROM keys GROUP BY ALL)
)
SELECT * EXCLUDE (table_rows), row_count / table_rows AS share, ceil(4 * 200 * row_count / table_rows)::BIGINT AS salts
FROM counts WHERE 200 * row_count > table_rows
