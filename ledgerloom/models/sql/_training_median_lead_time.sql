SELECT median(actual_days) FROM ${lead_times} WHERE order_date < '2024-01-01' AND delivery < '2024-01-01'
