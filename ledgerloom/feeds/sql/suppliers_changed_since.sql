SELECT vendor_id, terms_id, discount_pct, discount_days,
       coalesce(v.date_last_modified >= '2024-07-01', false) AS vendor_changed,
       coalesce(t.date_last_modified >= '2024-07-01', false) AS terms_changed,
       greatest(v.date_last_modified, t.date_last_modified) AS updated_at
FROM vendor_master v JOIN erp_setup t ON t.kind = 'terms' AND t.terms_id = v.default_terms_id
WHERE address IS NOT NULL AND company_id = 'C1' AND (vendor_changed OR terms_changed)
