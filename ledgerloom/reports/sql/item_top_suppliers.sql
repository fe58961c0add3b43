WITH supplies AS (
    SELECT inv_mast_uid, vendor_id, sum(qty_ordered) AS quantity, max(order_date) AS last_order_date
    FROM ${active_order_lines} JOIN po_hdr USING (po_no, company_no)
    WHERE inv_mast_uid IS NOT NULL AND qty_ordered > 0 AND vendor_id IS NOT NULL AND order_date >= '2020-01-01'
    GROUP BY ALL
)
SELECT inv_mast_uid, row_number() OVER (item ORDER BY quantity DESC, vendor_id)::INTEGER AS place, vendor_id, quantity,
       quantity::DOUBLE / sum(quantity) OVER item AS share, count(*) OVER item AS vendor_count, last_order_date
FROM supplies WINDOW item AS (PARTITION BY inv_mast_uid) QUALIFY place <= 3
