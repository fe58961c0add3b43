map_from_entries([(key, CASE json_type(record, '/' || key)
                            WHEN 'DOUBLE' THEN regexp_replace(record ->> ('/' || key), '[.]0$', '')
                            ELSE nullif(record ->> ('/' || key), '') END) FOR key IN json_keys(record)])
