WITH paid AS (
    SELECT voucher_no, check_date, check_no, bank_no,
           {method: CASE transmission_method WHEN 2694 THEN 'ACH/EFT' ELSE 'Cheque' END,
            check_no: trim(nullif(check_no, ''), ${white_space}), check_date: strftime(check_date, ${iso}),
            paid_in_full: h.paid_in_full IS NOT DISTINCT FROM 'Y', amount_paid: coalesce(p.amount_paid, 0),
            terms_amount_taken: coalesce(p.terms_amount_taken, 0)} AS entry
    FROM payment_detail p JOIN apinv_hdr h USING (voucher_no) WHERE check_date IS NOT NULL
)
SELECT voucher_no, trim(nullif(company_no, ''), ${white_space}) AS company_no,
       trim(nullif(invoice_no, ''), ${white_space}) AS invoice_no, strftime(invoice_date, ${iso}) AS invoice_date,
       invoice_amount, CASE currency_id ${currency_codes} ELSE currency_id::VARCHAR END AS currency,
       approved IS NOT DISTINCT FROM 'Y' AS approved, payments
FROM apinv_hdr
JOIN (SELECT voucher_no, list(entry ORDER BY check_date, check_no, bank_no, entry) AS payments FROM paid GROUP BY ALL)
    USING (voucher_no)
