SELECT po_no, company_no, vendor_id, order_date, date_last_modified, coalesce(line_numbers, []) AS line_numbers,
       coalesce(len(notes), 0)::INTEGER AS note_count
FROM po_hdr
LEFT JOIN (SELECT po_no, company_no, list(line_no ORDER BY line_no) AS line_numbers FROM po_line GROUP BY ALL)
    USING (po_no, company_no)
WHERE company_no = 'C1' AND order_date BETWEEN '2020-01-01' AND '2024-06-28' AND date_last_modified >= '2020-03-01'
