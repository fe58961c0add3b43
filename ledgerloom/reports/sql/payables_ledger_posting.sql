WITH vouchers AS (SELECT * FROM ${standing_vouchers} WHERE invoice_date IS NOT NULL),
tax_accounts AS (
    SELECT c.vat_code_uid, min(a.account_no) AS account_no
    FROM erp_setup c JOIN erp_setup a USING (chart_of_accts_uid)
    WHERE c.kind = 'vat_code' AND a.kind = 'account' GROUP BY ALL
), explained(voucher_no, account, amount) AS (
    SELECT voucher_no, ap_account_no, -invoice_amount FROM vouchers
    UNION ALL
    SELECT voucher_no, 'FREIGHT', freight_amount FROM vouchers
    UNION ALL
    SELECT voucher_no, purchase_account, purchase_amount FROM apinv_line
    UNION ALL
    SELECT voucher_no, charge.purchase_acct_no, charge.purchase_amt
    FROM (SELECT voucher_no, unnest(charges) AS charge FROM vouchers)
    UNION ALL
    SELECT voucher_no, account_no, tax.tax_amt
    FROM (SELECT voucher_no, unnest(vat) AS tax FROM vouchers) LEFT JOIN tax_accounts ON vat_code_uid = tax.vat_code_uid
), invoiced AS (
    SELECT * FROM explained UNION ALL SELECT voucher_no, 'SUSPENSE', -sum(amount) FROM explained GROUP BY voucher_no
), postings(company_no, currency_id, posted_at, named_account, amount) AS (
    SELECT company_no, currency_id, invoice_date, account, amount FROM invoiced JOIN vouchers USING (voucher_no)
    UNION ALL
    SELECT v.company_no, currency_id, check_date, unnest([cash_account_no, 'DISCOUNT', ap_account_no]),
           unnest([-p.amount_paid, -p.terms_amount_taken,
                   coalesce(p.amount_paid, 0) + coalesce(p.terms_amount_taken, 0)])
    FROM vouchers v JOIN ${effective_payments} p USING (voucher_no)
), months AS (
    SELECT company_no, currency_id, coalesce(nullif(trim(named_account, ${white_space}), ''), 'SUSPENSE') AS account,
           date_trunc('month', posted_at)::DATE AS posting_month,
           sum(greatest(amount, 0)) AS debit, sum(greatest(-amount, 0)) AS credit
    FROM postings WHERE amount <> 0 GROUP BY ALL
)
SELECT *, sum(debit - credit) OVER (PARTITION BY company_no, currency_id, account ORDER BY posting_month) AS balance
FROM months
