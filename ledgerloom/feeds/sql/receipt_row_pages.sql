WITH billed AS (
    SELECT receipt_number, po_line_number, sum(quantity_invoiced) AS invoiced,
           count(*) FILTER (reconciled_flag = 'N') AS unreconciled
    FROM apinv_line WHERE row_status_flag <> 700 AND receipt_number <> 0 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY receipt_number, po_line_number, company_no) AS position,
       (position - 1) // 500 + 1 AS page,
       receipt_number, po_line_number, po_number, company_no, item_id, qty_received, extended_cost,
       CASE WHEN unreconciled IS NULL THEN vouch_complete
            WHEN invoiced >= qty_received AND unreconciled = 0 THEN 'Y' ELSE 'N' END AS vouch_complete,
       count(*) OVER () AS total, (total - 1) // 500 + 1 AS total_pages, page = total_pages AS last_page
FROM ${receipt_rows} LEFT JOIN billed USING (receipt_number, po_line_number)
