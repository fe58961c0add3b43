SELECT CASE grouping(company_no, year_for_period, period)
           WHEN 0 THEN 'period' WHEN 1 THEN 'year' WHEN 3 THEN 'company' ELSE 'all' END AS level,
       company_no, year_for_period, period, count(*) AS voucher_count, count(DISTINCT vendor_id) AS vendor_count,
       coalesce(sum(home_currency_amt), 0) AS spend,
       coalesce(sum(home_currency_amt) FILTER (po_no IS NULL), 0) AS non_po_spend,
       coalesce(sum(home_currency_amt) FILTER (disputed_flag = 'Y'), 0) AS disputed_spend
FROM ${standing_vouchers} WHERE date_created >= '2020-01-01'
GROUP BY ROLLUP (company_no, year_for_period, period) HAVING count(*) > 0
