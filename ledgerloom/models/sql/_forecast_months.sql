SELECT inv_mast_uid, forecast_month, coalesce(quantity, 0) AS actual
FROM (SELECT DISTINCT inv_mast_uid, unnest(['2024-10-01', '2024-11-01', '2024-12-01'])::DATE AS forecast_month
      FROM ${monthly_demand} d WHERE d.forecast_month < '2024-10-01')
LEFT JOIN ${monthly_demand} USING (inv_mast_uid, forecast_month)
