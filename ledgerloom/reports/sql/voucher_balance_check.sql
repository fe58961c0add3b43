SELECT voucher_no, coalesce(h.invoice_amount, 0) AS invoice_amount, coalesce(h.freight_amount, 0) AS freight_amount,
       coalesce(shown, 0) AS shown_amount,
       coalesce(lines, 0) + coalesce(list_sum([charge.purchase_amt FOR charge IN charges]), 0)
           + coalesce(list_sum([tax.tax_amt FOR tax IN vat]), 0) - shown_amount AS hidden_amount,
       coalesce(h.invoice_amount, 0) - coalesce(h.freight_amount, 0) - shown_amount AS difference,
       difference = hidden_amount AS explained
FROM apinv_hdr h
LEFT JOIN (SELECT voucher_no, sum(purchase_amount) AS shown FROM ${voucher_detail_rows} GROUP BY ALL) USING (voucher_no)
LEFT JOIN (SELECT voucher_no, sum(purchase_amount) AS lines FROM apinv_line GROUP BY ALL) USING (voucher_no)
WHERE date_created >= '2020-01-01' AND difference <> 0
