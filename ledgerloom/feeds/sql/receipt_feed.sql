WITH billed AS (
    SELECT receipt_number, po_line_number, sum(quantity_invoiced) AS invoiced,
           count(*) FILTER (reconciled_flag = 'N') AS unreconciled
    FROM apinv_line WHERE row_status_flag <> 700 AND receipt_number <> 0 GROUP BY ALL
), nested AS (
    SELECT receipt_number,
           list({po_line_number: po_line_number, item_id: item_id, item_desc: item_desc, qty_received: qty_received,
                 unit_cost: unit_cost, pricing_unit: pricing_unit, total: extended_cost,
                 vouch_complete: CASE WHEN unreconciled IS NULL THEN vouch_complete
                                      WHEN invoiced >= qty_received AND unreconciled = 0 THEN 'Y' ELSE 'N' END}
                ORDER BY po_line_number) AS lines
    FROM ${receipt_rows} LEFT JOIN billed USING (receipt_number, po_line_number) GROUP BY ALL
)
SELECT receipt_number, po_number, trim(r.company_no, ${white_space}) AS company_no,
       nullif(location_id, 0) AS location_id,
       CASE currency_id ${currency_codes} ELSE nullif(currency_id, 0)::VARCHAR END AS currency,
       date_created, approved, lines
FROM ${receipt_rows} r JOIN nested USING (receipt_number)
QUALIFY row_number() OVER (PARTITION BY receipt_number ORDER BY po_line_number, r.company_no) = 1
