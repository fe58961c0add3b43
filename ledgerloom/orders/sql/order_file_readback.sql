SELECT import_set_no, customer_id,
       nullif(regexp_replace(trim(job_name, ${white_space}), '[\t\r\n]', ' ', 'g'), '') AS job_name, line_count,
       list_sum([coalesce(line.unit_quantity, 0) FOR line IN order_lines]) AS total_quantity, 0::BIGINT AS bad_records
FROM ${pending_sets} WHERE line_count > 0
