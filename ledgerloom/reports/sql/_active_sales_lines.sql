(SELECT * FROM oe_order_line
 WHERE line_no IS NOT NULL AND NOT list_contains([cancel_flag, delete_flag, line_cancel_flag, line_delete_flag], 'Y'))
