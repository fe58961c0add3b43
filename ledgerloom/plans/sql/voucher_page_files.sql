WITH placed AS (
    SELECT voucher_no, (row_number() OVER (ORDER BY voucher_no) - 1) // 500 + 1 AS page, count(*) OVER () AS total
    FROM apinv_hdr WHERE date_created >= '2020-01-01'
)
SELECT page, 500 AS page_size, count(*) AS vouchers, min(voucher_no) AS first_voucher_no,
       max(voucher_no) AS last_voucher_no, total, ceil(total / 500)::BIGINT AS total_pages,
       page = total_pages AS last_page
FROM placed GROUP BY page, total
