(SELECT *, coalesce(len(order_lines), 0) AS line_count FROM staged_orders
 WHERE trim(exported, ' ') IS DISTINCT FROM 'Y' AND import_set_no <> '')
