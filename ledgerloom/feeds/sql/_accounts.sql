(SELECT DISTINCT account_no, company_no FROM erp_setup WHERE kind = 'account')
