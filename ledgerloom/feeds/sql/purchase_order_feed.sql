WITH lines AS (
    SELECT l.po_no, l.company_no, l.line_no, l.cancel_flag, ${order_line_value} AS value,
           trim(nullif(a.gl_account_no, ''), ${white_space}) AS account
    FROM po_line l JOIN po_hdr h USING (po_no, company_no)
    LEFT JOIN ${item_accounts} a ON a.inv_mast_uid = l.inv_mast_uid AND a.location_id = h.location_id
), nested AS (
    SELECT po_no, company_no,
           list_reduce(list(CASE WHEN cancel_flag = 'Y' THEN 0 ELSE value END ORDER BY line_no),
                       lambda a, b: a + b) AS value,
           list({line_no: line_no, account: account, amount: floor(value * 100 + 0.5) / 100} ORDER BY line_no) AS lines
    FROM lines GROUP BY ALL
), notes AS (
    SELECT po_no, company_no,
           list(note_id ORDER BY coalesce(date_created, TIMESTAMP '1970-01-01'), note_id NULLS FIRST) AS note_ids
    FROM (SELECT po_no, company_no, unnest(notes, recursive := true) FROM po_hdr) GROUP BY ALL
)
SELECT h.po_no, h.company_no, vendor_id, strftime(order_date, ${iso}) AS order_date,
       delete_flag IS DISTINCT FROM 'Y' AND closed_flag IS DISTINCT FROM 'Y' AS is_active,
       CASE currency_id ${currency_codes} ELSE nullif(currency_id, 0)::VARCHAR END AS currency,
       nullif(trim(concat_ws(' ', c.first_name, c.last_name), ${white_space}), '') AS requester,
       floor(coalesce(value, 0) * 100 + 0.5) / 100 AS amount,
       coalesce(lines, []) AS lines, coalesce(note_ids, []) AS note_ids
FROM po_hdr h LEFT JOIN nested USING (po_no, company_no) LEFT JOIN notes USING (po_no, company_no)
LEFT JOIN erp_setup c ON c.kind = 'contact' AND c.contact_id = h.requested_by
WHERE h.order_date >= '2020-01-01'
