WITH entries AS (
    SELECT *, round(coalesce(tax_amt, 0) * coalesce(exchange_rate, 1), 2)::DECIMAL(38, 2) AS tax
    FROM (SELECT company_no, year_for_period, period, voucher_no, exchange_rate, unnest(vat, recursive := true)
          FROM ${standing_vouchers} WHERE date_created >= '2020-01-01')
)
SELECT company_no, year_for_period, period, vat_code_uid, trim(vat_cd, ${white_space}) AS vat_cd,
       count(DISTINCT voucher_no) AS voucher_count, sum(tax) AS home_tax,
       coalesce(sum(tax) FILTER (disputed_flag = 'Y'), 0) AS disputed_home_tax
FROM entries JOIN ${posted_tax_codes} USING (vat_code_uid) GROUP BY ALL
