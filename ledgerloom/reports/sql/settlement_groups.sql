WITH RECURSIVE holders AS (
    SELECT voucher_no AS node, (check_no, bank_no, company_no) AS shared, amount_paid FROM ${effective_payments}
),
${lowest_linked},
totals AS (
    SELECT lowest, count(DISTINCT node) AS group_vouchers, count(DISTINCT shared) AS group_checks,
           coalesce(sum(amount_paid), 0) AS group_paid
    FROM holders JOIN lowest_linked USING (node) GROUP BY lowest
)
SELECT node AS voucher_no, lowest AS group_id, group_vouchers, group_checks, group_paid
FROM lowest_linked JOIN totals USING (lowest)
