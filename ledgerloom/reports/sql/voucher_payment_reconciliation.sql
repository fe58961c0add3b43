WITH headers AS (
    SELECT voucher_no, (coalesce(amount_paid, 0) + coalesce(iva_withheld_amount, 0))::DECIMAL(38, 4) AS header_paid
    FROM apinv_hdr
), checks AS (
    SELECT voucher_no, sum(amount_paid) AS everything,
           sum(amount_paid) FILTER (check_date IS NOT NULL AND void IS DISTINCT FROM 'Y') AS effective
    FROM payment_detail GROUP BY ALL
)
SELECT voucher_no, header_paid, coalesce(effective, 0) AS checks_paid,
       coalesce(everything, 0) - checks_paid AS excluded_paid,
       CASE WHEN header_paid IS NULL THEN 'no_voucher' WHEN header_paid > checks_paid THEN 'header_higher'
            ELSE 'checks_higher' END AS finding
FROM headers FULL JOIN checks USING (voucher_no) WHERE header_paid IS DISTINCT FROM checks_paid
