(SELECT l.voucher_no, 'LINE' AS detail_type, item_id, description, quantity, unit_price, purchase_amount,
        disputed_flag, disputed_amt, freight_amount, freight_amount_display
 FROM apinv_line l JOIN ${accounts} a ON a.account_no = l.purchase_account AND a.company_no = l.company_no
 UNION ALL
 SELECT voucher_no, 'CHARGE', purchase_desc, left(invoice_no, 30), 1, purchase_amt, purchase_amt,
        disputed_flag, CASE WHEN disputed_flag = 'Y' THEN purchase_amt ELSE 0 END, 0, 0
 FROM (SELECT voucher_no, invoice_no, unnest(charges, recursive := true) FROM apinv_hdr) c
 JOIN ${accounts} a ON a.account_no = c.purchase_acct_no AND a.company_no = c.company_id
 UNION ALL
 SELECT voucher_no, 'VAT', vat_cd, description, 1, tax_amt, tax_amt,
        disputed_flag, CASE WHEN disputed_flag = 'Y' THEN tax_amt ELSE 0 END, 0, 0
 FROM (SELECT voucher_no, unnest(vat, recursive := true) FROM apinv_hdr) JOIN ${posted_tax_codes} USING (vat_code_uid))
