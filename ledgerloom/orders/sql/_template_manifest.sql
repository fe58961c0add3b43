SELECT import_set_no AS order_id, 'order_' || order_id || '_header.txt' AS header_file,
       'order_' || order_id || '_lines.txt' AS lines_file, 41 AS header_fields, 47 AS line_fields,
       line_count AS line_records
FROM ${pending_sets} WHERE line_count > 0
