(SELECT vat_code_uid, vat_cd, description FROM erp_setup
 WHERE kind = 'vat_code' AND chart_of_accts_uid IN (SELECT chart_of_accts_uid FROM erp_setup WHERE kind = 'account'))
