WITH aged AS (
    SELECT *, DATE '2025-01-01' - invoice_date::DATE
              - (SELECT coalesce(max(net_days), 0) FROM vendor_master m
                 JOIN erp_setup t ON kind = 'terms' AND terms_id = default_terms_id
                 WHERE m.vendor_id = v.vendor_id AND m.company_id = v.company_no) AS overdue
    FROM ${open_vouchers} v
)
SELECT company_no, vendor_id, currency_id, count(*) AS open_vouchers,
       coalesce(sum(balance) FILTER (overdue <= 0), 0) AS not_due,
       coalesce(sum(balance) FILTER (overdue BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(balance) FILTER (overdue BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(balance) FILTER (overdue BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(balance) FILTER (overdue > 90), 0) AS days_over_90,
       coalesce(sum(balance) FILTER (invoice_date IS NULL), 0) AS undated
FROM aged GROUP BY ALL
