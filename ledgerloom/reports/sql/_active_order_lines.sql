(SELECT DISTINCT * FROM po_line WHERE delete_flag IS DISTINCT FROM 'Y' AND cancel_flag IS DISTINCT FROM 'Y')
