SELECT voucher_no, currency_id, balance::DECIMAL(38, 4) AS balance,
       round(balance * nullif(v.exchange_rate, 0), 2)::DECIMAL(38, 2) AS booked_value,
       round(balance * nullif(r.exchange_rate, 0), 2)::DECIMAL(38, 2) AS current_value,
       current_value - booked_value AS unrealized_loss
FROM ${open_vouchers} v
LEFT JOIN erp_setup r ON kind = 'exchange_rate' AND from_currency_id = currency_id AND to_currency_id = 1
WHERE currency_id <> 1
