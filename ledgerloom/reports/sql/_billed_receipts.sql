(SELECT *, (SELECT coalesce(sum(quantity_invoiced), 0) FROM apinv_line i
            WHERE i.receipt_number = r.receipt_number AND i.po_line_number = r.po_line_number
              AND row_status_flag <> 700) AS billed
 FROM receipt_line r WHERE delete_flag = 'N')
