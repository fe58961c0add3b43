WITH vouchers AS (SELECT * FROM ${standing_vouchers} WHERE vendor_id IS NOT NULL AND invoice_date IS NOT NULL),
entries AS (
    SELECT vendor_id, company_no, currency_id, invoice_date AS entry_date, 'invoice' AS entry_type, voucher_no,
           coalesce(invoice_amount, 0)::DECIMAL(38, 4) AS amount
    FROM vouchers
    UNION ALL
    SELECT vendor_id, v.company_no, currency_id, check_date, 'payment', voucher_no,
           -coalesce(p.amount_paid, 0) - coalesce(p.terms_amount_taken, 0)
    FROM vouchers v JOIN ${effective_payments} p USING (voucher_no)
), placed AS (
    SELECT vendor_id, company_no, currency_id,
           row_number() OVER (PARTITION BY vendor_id, company_no, currency_id
                              ORDER BY entry_date, entry_type, voucher_no, amount) AS position,
           entry_date, entry_type, voucher_no, amount
    FROM entries
)
SELECT *, sum(amount) OVER (PARTITION BY vendor_id, company_no, currency_id ORDER BY position) AS balance FROM placed
