WITH paid AS (
    SELECT voucher_no, min(check_date) AS first_paid, coalesce(sum(terms_amount_taken), 0) AS taken
    FROM ${effective_payments} GROUP BY ALL
), tiers AS (
    SELECT voucher_no, v.vendor_id, (first_paid::DATE - invoice_date::DATE)::INTEGER AS days_to_pay, taken,
           round(invoice_amount * discount_pct, 2)::DECIMAL(38, 4) AS discount, discount_days
    FROM ${standing_vouchers} v JOIN paid USING (voucher_no)
    JOIN vendor_master m ON m.vendor_id = v.vendor_id AND m.company_id = v.company_no
    JOIN erp_setup t ON kind = 'terms' AND terms_id = default_terms_id AND discount_pct > 0
    WHERE invoice_date IS NOT NULL AND invoice_amount > 0
)
SELECT voucher_no, vendor_id, days_to_pay, max(discount) AS offered,
       coalesce(max(discount) FILTER (coalesce(discount_days, 0) >= days_to_pay), 0) AS earned, taken,
       greatest(offered - taken, 0) AS missed
FROM tiers GROUP BY voucher_no, vendor_id, days_to_pay, taken
