WITH paid AS (
    SELECT voucher_no, check_date,
           {check_no: check_no, bank_no: bank_no,
            method: CASE transmission_method WHEN 2694 THEN 'ACH/EFT' ELSE 'Cheque' END,
            amount_paid: coalesce(amount_paid, 0)} AS entry
    FROM payment_detail WHERE check_date::DATE = '2024-06-14'
)
SELECT voucher_no, vendor_id, invoice_amount, list(entry ORDER BY check_date, entry) AS payments
FROM apinv_hdr JOIN paid USING (voucher_no) GROUP BY ALL
