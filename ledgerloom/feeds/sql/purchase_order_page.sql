WITH placed AS (
    SELECT row_number() OVER (ORDER BY order_date DESC, po_no DESC, company_no) AS position, po_no, company_no,
           order_date, count(*) OVER () AS total
    FROM po_hdr WHERE order_date >= '2020-01-01'
)
SELECT position, po_no, company_no, order_date,
       (SELECT count(*) FROM po_line l WHERE l.po_no = p.po_no AND l.company_no = p.company_no) AS line_count,
       total, ceil(total / 100)::BIGINT AS total_pages, total_pages <= 2 AS last_page
FROM placed p WHERE position BETWEEN 101 AND 200
