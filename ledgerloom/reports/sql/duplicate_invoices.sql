SELECT voucher_no, min(voucher_no) OVER invoice AS original_voucher_no, vendor_id, invoice_key, invoice_amount,
       count(*) OVER invoice AS copies, paid AND first_value(paid) OVER (invoice ORDER BY voucher_no) AS paid_twice
FROM (SELECT *, upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
             paid_in_full IS NOT DISTINCT FROM 'Y' AS paid FROM ${standing_vouchers})
WHERE company_no IS NOT NULL AND vendor_id IS NOT NULL AND invoice_amount IS NOT NULL AND invoice_key <> ''
WINDOW invoice AS (PARTITION BY company_no, vendor_id, invoice_key, invoice_amount)
QUALIFY voucher_no <> original_voucher_no
