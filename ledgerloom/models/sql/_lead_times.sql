(SELECT *, (delivery::DATE - order_date::DATE)::INTEGER AS actual_days
 FROM po_hdr LEFT JOIN (SELECT po_number AS po_no, min(date_created) AS delivery FROM receipt_line
                        WHERE delete_flag = 'N' GROUP BY ALL) USING (po_no))
