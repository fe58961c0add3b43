SELECT voucher_no, disputed_flag IS NOT DISTINCT FROM 'Y' AS disputed FROM apinv_hdr WHERE date_created >= '2024-01-01'
