WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' WHEN 6 THEN 'CNY'
