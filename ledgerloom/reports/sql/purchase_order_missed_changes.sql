SELECT po_no, company_no, h.date_last_modified AS header_modified,
       list(DISTINCT line_no ORDER BY line_no) AS changed_lines, max(l.date_last_modified) AS last_line_change
FROM po_hdr h JOIN po_line l USING (po_no, company_no)
WHERE order_date >= '2020-01-01' AND (h.date_last_modified >= '2024-07-01') IS NOT TRUE
  AND l.date_last_modified >= '2024-07-01'
GROUP BY ALL
