(SELECT *, CASE WHEN cancel_flag = 'Y' THEN 'Canceled' WHEN delete_flag = 'Y' THEN 'Deleted'
                WHEN completed = 'Y' AND approved = 'Y' THEN 'Completed' WHEN approved = 'N' THEN 'Unapproved'
                ELSE 'Open' END AS status
 FROM oe_order_line QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY line_no NULLS FIRST) = 1)
