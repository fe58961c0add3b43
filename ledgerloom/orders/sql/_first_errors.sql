(WITH sent_orders AS ${sent_orders},
 headers AS (
     SELECT *, array_to_string([key FOR key IN ['customerId', 'companyId', 'salesLocationId', 'shipToId']
                                IF coalesce(sent ->> ('$.header.' || key), '') = ''], ', ') AS missing
     FROM sent_orders
 ), lines AS (
     SELECT *, array_to_string([key FOR key IN ['itemId', 'unitQuantity', 'unitOfMeasure']
                                IF coalesce(line ->> ('$.' || key), '') = ''], ', ') AS missing
     FROM (SELECT *, generate_subscripts(json_extract(sent, '$.lines[*]'), 1)::INTEGER AS line_pos,
                  unnest(json_extract(sent, '$.lines[*]')) AS line FROM sent_orders)
 ), errors(id, error_no, order_pos, line_pos, missing) AS (
     SELECT id, 1, NULL, NULL, NULL FROM orders_received ANTI JOIN sent_orders USING (id)
     UNION ALL SELECT id, 2, order_pos, NULL, NULL FROM headers WHERE json_type(sent) IS DISTINCT FROM 'OBJECT'
     UNION ALL SELECT id, 3, order_pos, NULL, NULL FROM headers
               WHERE json_type(sent, '$.header') IS DISTINCT FROM 'OBJECT'
     UNION ALL SELECT id, 4, order_pos, NULL, missing FROM headers WHERE missing <> ''
     UNION ALL SELECT id, 5, order_pos, NULL, NULL FROM headers ANTI JOIN lines USING (id, order_pos)
     UNION ALL SELECT id, 6, order_pos, NULL, string_agg(line_pos::VARCHAR, ', ' ORDER BY line_pos) FROM lines
               WHERE concat(sent ->> '$.header.contractNumber', line ->> '$.unitPrice') = '' GROUP BY id, order_pos
     UNION ALL SELECT id, 7, order_pos, line_pos, missing FROM lines WHERE missing <> ''
     UNION ALL SELECT id, 8, order_pos, NULL, NULL FROM ${sent_values} JOIN ${request_keys} USING (level, json_key)
               WHERE CASE WHEN text = '' OR holds = 'ignored' THEN false
                          WHEN json_kind IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN true
                          WHEN holds = 'date'
                              THEN length(text) > 8 AND NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          WHEN holds NOT LIKE '%number' THEN length(text) > try_cast(holds AS INTEGER)
                          WHEN regexp_full_match(trim(text, ${white_space}), ${numeric})
                              THEN try_cast(trim(text, ${white_space}) AS DECIMAL(18, 2)) IS NULL
                          ELSE holds = 'required number' END
 )
 SELECT * FROM errors
     QUALIFY row_number() OVER (PARTITION BY id ORDER BY error_no = 8, order_pos, error_no, line_pos) = 1)
