WITH comments AS (
    SELECT *, nullif(trim(concat_ws(' ', topic, note), ${white_space}), '') AS comment_text
    FROM (SELECT po_no, company_no, unnest(notes, recursive := true) FROM po_hdr WHERE order_date >= '2020-01-01')
)
SELECT po_no, company_no,
       row_number() OVER (PARTITION BY po_no, company_no
                          ORDER BY coalesce(date_created, TIMESTAMP '1970-01-01'), note_id NULLS FIRST,
                                   comment_text NULLS FIRST)::INTEGER AS position,
       po_no || ';' || coalesce(nullif(note_id, 0)::VARCHAR, 'comment') AS external_system_id,
       strftime(date_created, ${iso}) AS comment_date, comment_text
FROM comments
