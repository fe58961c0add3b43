WITH items AS (
    SELECT item_id, bool_or(inactive IS DISTINCT FROM 'Y' AND delete_flag IS DISTINCT FROM 'Y') AS in_use
    FROM inv_mast WHERE item_id <> '' GROUP BY ALL
), findings AS (
    SELECT import_set_no,
           list(line.line_no ORDER BY line.line_no NULLS FIRST) FILTER (in_use IS NULL) AS unknown,
           list(line.line_no ORDER BY line.line_no NULLS FIRST) FILTER (NOT in_use) AS retired
    FROM (SELECT import_set_no, unnest(order_lines) AS line FROM ${pending_sets})
    LEFT JOIN items ON item_id = trim(line.item_id, ${white_space}) GROUP BY ALL
), checked AS (
    SELECT import_set_no, line_count::INT AS line_count,
           coalesce(unknown, []) AS unknown_lines, coalesce(retired, []) AS retired_lines,
           EXISTS (FROM erp_setup WHERE kind = 'location' AND company_no = s.company_id
                   AND location_id = s.sales_location_id) AS location_known
    FROM ${pending_sets} s LEFT JOIN findings USING (import_set_no)
)
SELECT *, line_count > 0 AND len(unknown_lines) + len(retired_lines) = 0 AND location_known AS passed FROM checked
