SELECT p.company_no, CASE transmission_method WHEN 2694 THEN 'ACH/EFT' ELSE 'Cheque' END AS method,
       list(check_date::DATE - invoice_date::DATE) AS days
FROM ${effective_payments} p JOIN apinv_hdr USING (voucher_no) WHERE invoice_date IS NOT NULL GROUP BY ALL ORDER BY 1, 2
