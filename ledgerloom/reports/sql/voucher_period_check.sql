WITH compared AS (
    SELECT voucher_no, v.year_for_period AS posted_year, v.period AS posted_period,
           p.year_for_period AS expected_year, p.period AS expected_period
    FROM apinv_hdr v LEFT JOIN erp_setup p
        ON kind = 'period' AND p.company_no = v.company_no AND adjustment_period_flag IS DISTINCT FROM 'Y'
       AND invoice_date BETWEEN beginning_date AND ending_date
    WHERE invoice_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY voucher_no ORDER BY setup_uid) = 1
)
SELECT *, CASE WHEN expected_year IS NULL OR expected_period IS NULL THEN 'no_period'
               WHEN posted_year IS NULL OR posted_period IS NULL THEN 'unposted'
               WHEN (posted_year, posted_period) > (expected_year, expected_period) THEN 'late'
               WHEN (posted_year, posted_period) < (expected_year, expected_period) THEN 'early' END AS finding
FROM compared WHERE finding IS NOT NULL
