SELECT voucher_no, detail_type, trim(nullif(item_id, ''), ${white_space}) AS item_id,
       trim(nullif(description, ''), ${white_space}) AS description, quantity, unit_price, purchase_amount,
       disputed_flag IS NOT DISTINCT FROM 'Y' AS disputed, disputed_amt, freight_amount, freight_amount_display
FROM ${voucher_detail_rows}
WHERE voucher_no IN (SELECT voucher_no FROM apinv_hdr WHERE date_created >= '2020-01-01')
