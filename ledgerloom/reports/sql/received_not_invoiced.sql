SELECT po_number, currency_id, count(*) AS open_lines, sum(qty_received - billed) AS open_quantity,
       sum(coalesce(extended_cost, 0)::DOUBLE * (qty_received - billed) / qty_received) AS accrual,
       min(date_created) AS oldest_receipt
FROM ${billed_receipts} WHERE date_created >= '2020-01-01' AND qty_received > 0 AND qty_received > billed GROUP BY ALL
