(SELECT id, order_pos, level, json_key, json_type(record, '/' || json_key) AS json_kind,
        coalesce(record ->> ('/' || json_key), '') AS text
 FROM (SELECT *, unnest(json_keys(record)) AS json_key
       FROM (SELECT id, order_pos, 'header' AS level, json_extract(sent, '$.header') AS record FROM ${sent_orders}
             UNION ALL
             SELECT id, order_pos, 'line', unnest(json_extract(sent, '$.lines[*]')) FROM ${sent_orders})))
