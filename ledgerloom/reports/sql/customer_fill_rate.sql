SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_no) AS order_count,
       order_count - count(DISTINCT order_no) FILTER (filled < qty_ordered) AS perfect_orders, count(*) AS line_count,
       count(*) FILTER (filled = qty_ordered) AS fulfilled_lines, sum(filled)::DOUBLE / sum(qty_ordered) AS fill_rate
FROM (SELECT *, least(greatest(coalesce(qty_invoiced, 0), 0), qty_ordered) AS filled FROM ${active_sales_lines})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND qty_ordered > 0 GROUP BY customer_id, order_month
