SELECT h.po_no, h.company_no, coalesce(any_value(receipts), 0) AS receipt_count,
       count(DISTINCT v.voucher_no) AS voucher_count,
       count(DISTINCT (check_no, bank_no, p.company_no)) FILTER (check_no IS NOT NULL) AS check_count,
       any_value(received) AS first_receipt, min(invoice_date) AS first_invoice, max(check_date) AS last_payment,
       (last_payment::DATE - order_date::DATE)::INTEGER AS cycle_days,
       CASE WHEN check_count > 0 THEN 'paid' WHEN voucher_count > 0 THEN 'invoiced'
            WHEN receipt_count > 0 THEN 'received' ELSE 'ordered' END AS stage
FROM po_hdr h
LEFT JOIN (SELECT po_number, count(DISTINCT receipt_number) AS receipts, min(date_created) AS received
           FROM receipt_line WHERE delete_flag = 'N' GROUP BY ALL) r ON r.po_number = h.po_no
LEFT JOIN ${standing_vouchers} v ON v.po_no = h.po_no AND v.company_no = h.company_no
LEFT JOIN ${effective_payments} p ON p.voucher_no = v.voucher_no
WHERE order_date >= '2020-01-01' GROUP BY h.po_no, h.company_no, order_date
