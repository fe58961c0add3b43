(SELECT *, coalesce(invoice_amount, 0) - coalesce(amount_paid, 0) - coalesce(terms_amount_taken, 0)
           - coalesce(iva_withheld_amount, 0) - coalesce(iva_terms_amount_taken, 0) AS balance
 FROM ${standing_vouchers} WHERE paid_in_full IS DISTINCT FROM 'Y' AND balance <> 0)
