SELECT row_number() OVER (ORDER BY company_no NULLS FIRST, period NULLS FIRST, setup_uid) AS position, company_no,
       period, year_for_period, period_closed, date_last_modified, beginning_date, ending_date, adjustment_period_flag
FROM erp_setup WHERE kind = 'period' AND year_for_period = 2024
