SELECT company_no, year(order_date) AS order_year, count(*), count(DISTINCT inv_mast_uid), count(DISTINCT vendor_id),
       count(DISTINCT po_no)
FROM po_line JOIN po_hdr USING (po_no, company_no) WHERE order_date >= '2020-01-01'
GROUP BY GROUPING SETS ((company_no, order_year), (company_no)) ORDER BY 1, 2 NULLS FIRST
