WITH requests AS (SELECT DISTINCT line.item_id AS requested_id FROM (SELECT unnest(order_lines) AS line
    FROM staged_orders))
SELECT requested_id, inv_mast_uid IS NOT NULL AS found, ${item_columns}
FROM requests LEFT JOIN inv_mast ON item_id = left(trim(requested_id, ${white_space}), 50)
WHERE requested_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY inv_mast_uid) = 1
