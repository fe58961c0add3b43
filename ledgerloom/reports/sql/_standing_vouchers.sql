(SELECT * FROM apinv_hdr WHERE reverse_flag IS DISTINCT FROM 'Y')
