-- Each header and line is turned into JSON, so that one rule per kind of field covers all 82 columns.
(WITH due AS (SELECT * FROM ${pending_sets} WHERE line_count > 0),
 records AS (
     SELECT row_number() OVER () AS record_id, * FROM (
         SELECT import_set_no, 'SOH' AS kind, NULL AS line_no, to_json(header) AS fields
         FROM (SELECT COLUMNS(* EXCLUDE (exported, order_lines, line_count))::VARCHAR FROM due) header
         UNION ALL
         SELECT owner, 'SOL', line_no::DECIMAL(18, 2), to_json(line)
         FROM (SELECT COLUMNS(*)::VARCHAR
               FROM (SELECT unnest(order_lines, recursive := true), import_set_no AS owner FROM due)) line)
 ), named AS (
     SELECT *, unnest(json_keys(fields)) AS name, generate_subscripts(json_keys(fields), 1) AS place FROM records
 ), trimmed AS (
     SELECT *, trim(coalesce(fields ->> name, ''), ${white_space}) AS v FROM named WHERE name <> 'owner'
 ), formatted AS (
     SELECT record_id, import_set_no, kind, line_no, place, CASE
         WHEN v = '' THEN ''
         WHEN place = 1 THEN repeat('0', 4 - length(v)) || v
         WHEN name IN ('customer_id', 'sales_location_id', 'ship_to_id', 'source_location_id', 'carrier_id', 'line_no',
                       'unit_quantity', 'ship_location_id', 'supplier_id', 'allocation_qty')
             THEN regexp_replace(v, '[.]?0*$', '')
         WHEN name IN ('unit_price', 'commission_cost', 'other_cost', 'po_cost') AND regexp_full_match(v, ${numeric})
             THEN regexp_replace(round(v::DECIMAL(38, 18), 4)::VARCHAR, '[.]?0*$', '')
         WHEN name NOT LIKE '%_date' THEN v
         WHEN v IN ('00000000', '0000-00-00') THEN ''
         WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN v[6:7] || '/' || v[9:10] || '/' || v[1:4]
         WHEN regexp_full_match(v, '[0-9]{8}') AND v[1:2] > '12' THEN v[5:6] || '/' || v[7:8] || '/' || v[1:4]
         WHEN regexp_full_match(v, '[0-9]{8}') THEN v[1:2] || '/' || v[3:4] || '/' || v[5:8]
         ELSE v END AS text
     FROM trimmed
 ), joined AS (
     SELECT record_id, import_set_no, kind, line_no,
            string_agg(regexp_replace(text, '[\t\r\n]', ' ', 'g'), chr(9) ORDER BY place) AS record
     FROM formatted GROUP BY ALL
 )
 SELECT import_set_no, kind,
        row_number() OVER (PARTITION BY import_set_no, kind ORDER BY line_no NULLS FIRST, record)::INTEGER AS position,
        record
 FROM joined)
