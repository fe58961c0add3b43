WITH nested AS (
    SELECT voucher_no,
           list({detail_type: detail_type, item_id: trim(nullif(item_id, ''), ${white_space}), amount: purchase_amount}
                ORDER BY detail_type, item_id NULLS FIRST, purchase_amount NULLS FIRST) AS details
    FROM ${voucher_detail_rows} GROUP BY ALL
)
SELECT voucher_no,
       (SELECT min(location_id) FROM erp_setup s
        WHERE kind = 'location' AND s.company_no = h.company_no AND s.default_branch_id = h.branch_id) AS location_id,
       CASE WHEN po_no IS NULL THEN 'Non-PO' ELSE 'PO' END AS po_type,
       trim(nullif(invoice_no, ''), ${white_space}) AS invoice_no, strftime(invoice_date, ${iso}) AS invoice_date,
       CASE currency_id ${currency_codes} ELSE nullif(currency_id, 0)::VARCHAR END AS currency, invoice_amount,
       (amount_paid + terms_amount_taken + iva_withheld_amount + iva_terms_amount_taken)::DECIMAL(38, 4)
           AS total_amount_paid,
       reverse_flag IS NOT DISTINCT FROM 'Y' AS canceled, coalesce(details, []) AS details
FROM apinv_hdr h LEFT JOIN nested USING (voucher_no)
WHERE date_created >= '2020-01-01'
