(SELECT id, processed, generate_subscripts(orders, 1)::INTEGER AS order_pos, unnest(orders) AS sent
 FROM (SELECT id, processed,
              CASE WHEN json_array_length(body, '$.orders') > 0 THEN json_extract(body, '$.orders[*]')
                   WHEN (body ->> '$.header') <> '' AND json_type(body, '$.lines') = 'ARRAY' THEN [body] END AS orders
       FROM (SELECT id, processed, try_cast(payload AS JSON) AS body FROM orders_received)))
