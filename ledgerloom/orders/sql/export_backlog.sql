SELECT import_set_no,
       row_number() OVER (ORDER BY CASE WHEN regexp_full_match(import_set_no, '[0-9]+') THEN import_set_no::HUGEINT END
                                   NULLS FIRST, import_set_no) AS position,
       line_count::INTEGER AS line_count, CASE WHEN line_count > 0 THEN 'ready' ELSE 'no_lines' END AS status
FROM ${pending_sets}
