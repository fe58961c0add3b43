-- The reciprocal is worked out in integers, because dividing decimals would go through doubles.
SELECT CASE from_currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' END AS from_currency,
       CASE to_currency_id WHEN 1 THEN 'CAD' WHEN 3 THEN 'USD' WHEN 4 THEN 'EUR' END AS to_currency,
       try_cast(round(exchange_rate, 4) AS DECIMAL(10, 4)) AS exchange_rate,
       try_cast((sign(billionths) * ((20000000000000 + abs(billionths)) // (2 * abs(billionths))))::DECIMAL(20, 0)
                * 0.0001 AS DECIMAL(10, 4)) AS reverse_exchange_rate,
       exchange_date
FROM (SELECT *, nullif((exchange_rate * 1000000000)::HUGEINT, 0) AS billionths FROM erp_setup)
WHERE kind = 'exchange_rate'
