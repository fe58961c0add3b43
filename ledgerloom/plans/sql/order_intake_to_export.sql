WITH exported AS (
    SELECT import_set_no, NULL AS payload_id, customer_id, line_count FROM ${pending_sets} WHERE line_count > 0
    UNION ALL
    SELECT import_set_no, payload_id, trim(sent ->> '$.header.customerId', ${white_space})::DECIMAL(18, 2),
           lines_inserted
    FROM ${acknowledgements} a JOIN ${sent_orders} s ON s.id = a.payload_id AND s.order_pos = a.order_pos
)
SELECT import_set_no, payload_id, 'SOH' || import_set_no || '.txt' AS header_file,
       'SOL' || import_set_no || '.txt' AS line_file,
       repeat('0', 4 - length(import_set_no)) || import_set_no AS set_field,
       coalesce(regexp_replace(customer_id::VARCHAR, '[.]?0*$', ''), '') AS customer_field, line_count AS line_records
FROM exported
