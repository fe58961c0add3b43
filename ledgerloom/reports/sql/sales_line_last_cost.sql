WITH costs AS (
    SELECT * FROM receipt_line WHERE delete_flag = 'N' AND unit_cost IS NOT NULL AND date_created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inv_mast_uid, date_created
        ORDER BY receipt_number DESC, po_line_number DESC) = 1
)
SELECT order_no, line_no, s.inv_mast_uid, receipt_number, c.date_created AS cost_date, unit_cost, pricing_unit_size,
       currency_id
FROM oe_order_line s ASOF LEFT JOIN costs c ON c.inv_mast_uid = s.inv_mast_uid AND s.order_date >= c.date_created
WHERE line_no IS NOT NULL
