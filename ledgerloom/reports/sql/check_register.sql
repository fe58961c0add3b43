SELECT company_no, bank_no, check_no, max(p.check_date) AS check_date, max(p.check_amount) AS check_amount,
       CASE WHEN bool_or(transmission_method = 2694) THEN 'ACH/EFT' ELSE 'Cheque' END AS method,
       CASE WHEN bool_or(void = 'Y') THEN 'void' WHEN bool_or(cleared_bank = 'Y') THEN 'cleared'
            ELSE 'outstanding' END AS status,
       count(DISTINCT voucher_no) AS voucher_count, coalesce(sum(amount_paid), 0) AS applied,
       max(p.check_amount) - applied AS unapplied
FROM payment_detail p GROUP BY company_no, bank_no, check_no
