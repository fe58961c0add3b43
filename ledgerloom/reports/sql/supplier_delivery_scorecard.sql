SELECT vendor_id, count(*) AS order_count, count(delivery) AS delivered,
       count(*) FILTER (delivery <= date_due::DATE) AS on_time, avg(delivery - order_date::DATE) AS mean_lead_days,
       median(delivery - order_date::DATE) AS median_lead_days
FROM po_hdr
LEFT JOIN (SELECT po_number AS po_no, min(date_created)::DATE AS delivery FROM receipt_line
           WHERE delete_flag = 'N' GROUP BY ALL) USING (po_no)
WHERE order_date >= '2020-01-01' AND vendor_id IS NOT NULL AND delete_flag IS DISTINCT FROM 'Y' GROUP BY ALL
