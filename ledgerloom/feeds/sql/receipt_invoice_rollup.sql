SELECT receipt_number, po_line_number, count(*) AS invoice_lines, sum(quantity_invoiced) AS quantity_invoiced,
       count(*) FILTER (reconciled_flag = 'N') AS unreconciled_count
FROM apinv_line WHERE row_status_flag <> 700 GROUP BY ALL
