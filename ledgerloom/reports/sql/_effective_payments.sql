(SELECT * FROM payment_detail WHERE check_date IS NOT NULL AND void IS DISTINCT FROM 'Y')
