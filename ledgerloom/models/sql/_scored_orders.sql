SELECT po_no, company_no, actual_days FROM ${lead_times} WHERE order_date >= '2024-01-01'
