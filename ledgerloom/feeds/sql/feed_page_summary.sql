WITH totals(feed, total) AS (
    SELECT 'purchase_orders', count(*) FROM po_hdr WHERE order_date >= '2020-01-01'
    UNION ALL SELECT 'vouchers', count(*) FROM apinv_hdr WHERE date_created >= '2020-01-01'
    UNION ALL SELECT 'payments', count(check_date) FROM payment_detail JOIN apinv_hdr USING (voucher_no)
    UNION ALL SELECT 'receipts', count(*) FROM ${receipt_rows}
    UNION ALL SELECT 'suppliers', count(address) FROM vendor_master
              JOIN erp_setup ON kind = 'terms' AND terms_id = default_terms_id
    UNION ALL SELECT 'payment_terms', count(DISTINCT terms_id) FROM erp_setup WHERE kind = 'terms'
), asked AS (
    SELECT feed, unnest([1, 3, 2]) AS page, unnest([0, 100, 5000]) AS asked_limit,
           unnest([500, 100, 2000]) AS page_size, total
    FROM totals
)
SELECT *, ceil(total / page_size)::BIGINT AS total_pages,
       CASE WHEN total = 0 THEN page = 1 ELSE page >= total_pages END AS last_page
FROM asked
