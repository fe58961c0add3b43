WITH staged AS (
    SELECT import_set_no, 'header' AS level,
           unnest(['order_date', 'requested_date', 'quote_expiration_date', 'promise_date']) AS field,
           unnest([order_date, requested_date, quote_expiration_date, promise_date]) AS stored
    FROM staged_orders
    UNION ALL
    SELECT import_set_no, 'line',
           unnest(['unit_price', 'required_date', 'expedite_date', 'commission_cost', 'other_cost', 'po_cost',
                   'promise_date']),
           unnest([unit_price, required_date, expedite_date, commission_cost, other_cost, po_cost, promise_date])
    FROM (SELECT import_set_no, unnest(order_lines, recursive := true) FROM staged_orders)
), readable AS (
    SELECT *, trim(coalesce(stored, ''), ${white_space}) AS v,
           CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN v
                WHEN regexp_full_match(v, '[0-9]{8}') AND v[1:2] > '12' THEN v[1:4] || '-' || v[5:6] || '-' || v[7:8]
                WHEN regexp_full_match(v, '[0-9]{8}') THEN v[5:8] || '-' || v[1:2] || '-' || v[3:4] END AS iso
    FROM staged
)
SELECT level, field,
       CASE WHEN v = '' THEN 'empty'
            WHEN field NOT LIKE '%date' THEN CASE WHEN regexp_full_match(v, ${numeric}) THEN 'ok' ELSE 'unreadable' END
            WHEN iso = '0000-00-00' THEN 'empty'
            WHEN iso IS NULL THEN 'unreadable'
            WHEN iso >= '0001' AND try_cast(iso AS DATE) IS NOT NULL THEN 'ok' ELSE 'impossible' END AS verdict,
       count(*) AS value_count, count(DISTINCT import_set_no) AS set_count
FROM readable GROUP BY ALL
