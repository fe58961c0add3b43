WITH outcomes(rule, matched) AS (
    SELECT 'po_line_order', EXISTS (FROM po_hdr h WHERE h.po_no = l.po_no AND h.company_no = l.company_no)
        FROM po_line l
    UNION ALL SELECT 'receipt_order', po_number IN (SELECT po_no FROM po_hdr) FROM receipt_line
    UNION ALL SELECT 'receipt_item', inv_mast_uid IN (SELECT inv_mast_uid FROM inv_mast) FROM receipt_line
    UNION ALL SELECT 'line_voucher', voucher_no IN (SELECT voucher_no FROM apinv_hdr) FROM apinv_line
    UNION ALL SELECT 'line_account',
                     EXISTS (FROM ${accounts} a WHERE account_no = purchase_account AND a.company_no = l.company_no)
              FROM apinv_line l
    UNION ALL SELECT 'charge_account',
                     EXISTS (FROM ${accounts} WHERE account_no = purchase_acct_no AND company_no = company_id)
              FROM (SELECT unnest(charges, recursive := true) FROM apinv_hdr)
    UNION ALL SELECT 'vat_code', vat_code_uid IN (SELECT vat_code_uid FROM ${posted_tax_codes})
              FROM (SELECT unnest(vat, recursive := true) FROM apinv_hdr)
    UNION ALL SELECT 'payment_voucher', voucher_no IN (SELECT voucher_no FROM apinv_hdr) FROM payment_detail
    UNION ALL SELECT 'supplier_address', address IS NOT NULL FROM vendor_master
    UNION ALL SELECT 'supplier_terms', default_terms_id IN (SELECT terms_id FROM erp_setup WHERE kind = 'terms')
              FROM vendor_master
    UNION ALL SELECT 'sales_item', inv_mast_uid IN (SELECT inv_mast_uid FROM inv_mast)
              FROM oe_order_line WHERE line_no IS NOT NULL
), rules AS (
    SELECT unnest(['po_line_order', 'receipt_order', 'receipt_item', 'line_voucher', 'line_account', 'charge_account',
                   'vat_code', 'payment_voucher', 'supplier_address', 'supplier_terms', 'sales_item']) AS rule
)
SELECT r.rule, count(o.rule) AS checked, count(o.rule) FILTER (matched IS NOT TRUE) AS dropped
FROM rules r LEFT JOIN outcomes o ON o.rule = r.rule GROUP BY r.rule
