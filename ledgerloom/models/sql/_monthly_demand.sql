(SELECT inv_mast_uid, date_trunc('month', order_date)::DATE AS forecast_month, sum(qty_ordered) AS quantity
 FROM oe_order_line WHERE line_no IS NOT NULL AND inv_mast_uid IS NOT NULL AND qty_ordered > 0 GROUP BY ALL)
