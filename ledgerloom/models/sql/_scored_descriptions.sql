SELECT voucher_no, description, count(*) AS line_count FROM ${scored_expense_lines} GROUP BY ALL
