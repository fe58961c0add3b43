WITH vouchers AS (SELECT * FROM ${standing_vouchers} WHERE vendor_id IS NOT NULL AND invoice_amount > 0),
quartiles AS (
    SELECT vendor_id, currency_id, len(amounts) AS group_size, amounts[ceil(group_size / 4)::BIGINT] AS q1,
           amounts[ceil(3 * group_size / 4)::BIGINT] AS q3
    FROM (SELECT vendor_id, currency_id, list(invoice_amount ORDER BY invoice_amount) AS amounts
        FROM vouchers GROUP BY ALL)
)
SELECT voucher_no, v.vendor_id, v.currency_id, invoice_amount, group_size, q1, q3
FROM vouchers v JOIN quartiles q ON q.vendor_id = v.vendor_id AND q.currency_id IS NOT DISTINCT FROM v.currency_id
WHERE group_size >= 10 AND invoice_amount > q3 + 3 * (q3 - q1)
