WITH placed AS (
    SELECT row_number() OVER (ORDER BY invoice_date DESC NULLS LAST, voucher_no, check_date, check_no, bank_no,
                                       p.company_no, p.amount_paid NULLS FIRST) AS position,
           voucher_no, invoice_date, check_date, check_no, bank_no, p.company_no, p.amount_paid
    FROM payment_detail p JOIN apinv_hdr USING (voucher_no) WHERE check_date IS NOT NULL
)
SELECT position, (position - 1) // 500 + 1 AS page, * EXCLUDE (position) FROM placed
