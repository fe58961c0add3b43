(SELECT id AS payload_id, order_pos,
        ((SELECT coalesce(max(import_set_no::BIGINT), 0) FROM staged_orders
            WHERE regexp_full_match(import_set_no, '[0-9]+'))
         + row_number() OVER (ORDER BY id, order_pos))::VARCHAR AS import_set_no,
        json_array_length(sent, '$.lines')::INTEGER AS lines_inserted,
            nullif(sent ->> '$.header.jobName', '') AS reference1
 FROM ${sent_orders} ANTI JOIN ${first_errors} USING (id) WHERE NOT processed)
