WITH documents(feed, id, position) AS (
    SELECT 'purchase_orders', po_no || ';' || company_no,
           row_number() OVER (ORDER BY order_date DESC, po_no DESC, company_no)
    FROM po_hdr WHERE order_date >= '2020-01-01'
    UNION ALL
    SELECT 'vouchers', voucher_no::VARCHAR, row_number() OVER (ORDER BY voucher_no)
    FROM apinv_hdr WHERE date_created >= '2020-01-01'
    UNION ALL
    SELECT 'payments', voucher_no::VARCHAR, row_number() OVER (ORDER BY invoice_date DESC NULLS LAST, voucher_no)
    FROM apinv_hdr WHERE voucher_no IN (SELECT voucher_no FROM payment_detail WHERE check_date IS NOT NULL)
    UNION ALL
    SELECT 'suppliers', vendor_id || ';' || company_id, row_number() OVER (ORDER BY vendor_id, company_id)
    FROM vendor_master JOIN erp_setup ON kind = 'terms' AND terms_id = default_terms_id WHERE address IS NOT NULL
    UNION ALL
    SELECT 'payment_terms', id, row_number() OVER (ORDER BY id)
    FROM (SELECT DISTINCT trim(terms_id, ${white_space}) AS id FROM erp_setup WHERE kind = 'terms') WHERE id <> ''
), asked AS (
    SELECT feed, unnest([1, 3, 2]) AS page, unnest([500, 100, 2000]) AS page_size,
           coalesce(list(id ORDER BY position) FILTER (id IS NOT NULL), []) AS ids, count(id) AS total
    FROM unnest(['purchase_orders', 'vouchers', 'payments', 'suppliers', 'payment_terms']) feeds(feed)
    LEFT JOIN documents USING (feed) GROUP BY feed
)
SELECT feed, page, page_size, ids[(page - 1) * page_size + 1:page * page_size] AS document_ids, total,
       ceil(total / page_size)::BIGINT AS total_pages,
       CASE WHEN total = 0 THEN page = 1 ELSE page >= total_pages END AS last_page
FROM asked
